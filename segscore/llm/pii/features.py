"""Integer features describing the format and context of a PII candidate ``c``, as SQL expressions."""

from segscore.llm.pii.arrays import regex_literal
from segscore.llm.pii.candidates import KINDS, luhn_remainder

# Keywords that typically precede each kind of PII, and keywords that precede non-PII numbers and codes.
CONTEXT_KEYWORDS = {
    "email": "e?mail|contact|write|reach",
    "ip": "ip|ipv|address|host|client|server",
    "card": "(?:master)?card|visa|amex|payment|(?:kredit)?karte|carte|tarjeta",
    "phone": "(?:t[eé]l[eé])?phone|t[eé]l|tel[eé]fono?|call|mobile|fax|cell|contact",
    "mac": "mac|device|hardware",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "national_id": "ssn|social security|taxpayer|national id",
    "secret": "(?:api|access|auth)?(?:token|key)|secret|password|passwd|bearer|authorization|credentials?",
}
NON_PII_KEYWORDS = (
    "order|invoice|tracking|isbn|serial|sku|part|version|build|commit|checksum|sha256|sha1|md5|hash|ticket"
    "|ref|total|price|population|timestamp|barcode|model"
)
# API key and token prefixes of well-known services.
KEY_PREFIXES = r"^(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|[sr]k[-_]|xox[abprs]-|eyJ)"
DATE_PATTERN = r"^(?:(?:19|20)\d\d[-./][01]?\d[-./][0-3]?\d|[0-3]?\d[-./][0-3]?\d[-./](?:19|20)\d\d)(?!\d)"


def _count_matches(pattern: str) -> str:
    return f"regexp_count(c.value, {regex_literal(pattern)})"


def _matches(field: str, pattern: str) -> str:
    return f"int(c.{field} rlike {regex_literal(pattern)})"


def _preceded_by(keywords: str) -> str:
    return _matches("before", rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")


_KIND_KEYWORD_CASES = " ".join(
    f"when '{kind}' then {_preceded_by(keywords)}"
    for kind, keywords in CONTEXT_KEYWORDS.items()
)

FEATURES = {
    **{f"is_{kind}": f"int(c.kind = '{kind}')" for kind in KINDS},
    "length": "length(c.value)",
    "n_digits": _count_matches("[0-9]"),
    "n_spaces": _count_matches(" "),
    "n_dots": _count_matches("[.]"),
    "n_dashes": _count_matches("-"),
    "n_colons": _count_matches(":"),
    "n_brackets": _count_matches(r"[()\[\]]"),
    "n_joiners": _count_matches("[_/]"),
    "n_digit_groups": _count_matches("[0-9]+"),
    "n_class_changes": _count_matches(
        "[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])"
    ),
    "first_group_length": "length(regexp_extract(c.value, '[0-9]+', 0))",
    "last_group_length": "length(regexp_extract(reverse(c.value), '[0-9]+', 0))",
    "passes_luhn": f"int({luhn_remainder('c.value')} = 0)",
    "first_digit": "ascii(regexp_extract(c.value, '[0-9]', 0))",
    "is_hex": _matches("value", "^[0-9A-Fa-f-]++$"),
    "is_date": _matches("value", DATE_PATTERN),
    "is_years": _matches("value", r"^(?:[ (-]*+(?:19|20)\d\d)++$"),
    "has_spelt_dot": _matches("value", r"(?i)\bdot\b"),
    "has_key_prefix": _matches("value", KEY_PREFIXES),
    "has_own_cue": f"case c.kind {_KIND_KEYWORD_CASES} end",
    "has_harmless_cue": _preceded_by(NON_PII_KEYWORDS),
    "is_assigned": _matches("before", r"""[:=] ?["']?$"""),
    "follows_symbol": _matches("before", "(?:[$€£#] ?|[./])$"),
    "precedes_unit": _matches(
        "after", r"(?i)^ ?(?:%(?!%)|€|(?:usd|eur|kg|km|ms|bytes|people|units)\b)"
    ),
}

FEATURE_ARRAY = f"array({', '.join(FEATURES.values())})"
