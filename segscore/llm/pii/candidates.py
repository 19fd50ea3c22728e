"""Regex-based generators of candidate PII spans.

Every quantifier in the patterns is possessive or bounded, and no pattern retries inside a run it has
already failed on. A text of a million digits or letters is therefore matched in linear time, without stack growth.
"""

from typing import NamedTuple

from segscore.llm.pii.arrays import let, regex_literal, prefix_scan

KINDS = ("email", "ip", "card", "phone", "mac", "iban", "national_id", "secret")
CONTEXT_BEFORE, CONTEXT_AFTER = 32, 12
CANDIDATE_TYPE = "struct<kind string, start int, end int, is_strict boolean, value string, before string, after string>"


class CandidateGenerator(NamedTuple):
    """Generates candidates from matches of ``pattern`` in texts that pass the cheaper prefilter ``needs``.

    If ``strict_test`` is set, matches whose ``value`` passes it are treated as definite PII and the rest are dropped.
    """

    kind: str
    pattern: str
    needs: str
    strict_test: str | None = None


def extract_digits(value: str) -> str:
    """Return SQL that strips all non-digit characters from ``value``."""
    return f"regexp_replace({value}, '[^0-9]', '')"


def luhn_remainder(digits: str) -> str:
    """Return SQL for the Luhn sum modulo 10, which is 0 for a valid card number."""
    luhn_term = "if(from_right % 2 = 0, ascii(digit) - 48, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[ascii(digit) - 48])"
    terms = f"transform(regexp_extract_all(reverse({digits}), '[0-9]', 0), (digit, from_right) -> {luhn_term})"
    return f"aggregate({terms}, 0, (total, term) -> (total + term) % 10)"


def _contains_any(*substrings: str) -> str:
    return " or ".join(f"contains(whole, '{substring}')" for substring in substrings)


_N_DIGITS = f"length({extract_digits('value')})"
_SPELT_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| at | AT )"
_SPELT_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| dot | DOT )"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _contains_any("@"),
        "true",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "has_digit",
        "forall(split(value, '[.]'), part -> double(part) <= 255)",
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "has_digit",
        f"if({_N_DIGITS} between 16 and 19, {luhn_remainder('value')} = 0, false)",
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _contains_any("+"),
        f"{_N_DIGITS} between 8 and 15",
    ),
    CandidateGenerator(
        "email",
        rf"(?<![\w.%+-])[\w.%+-]++{_SPELT_AT}[\w-]++(?:(?:{_SPELT_DOT}|\.)[\w-]++)++",
        _contains_any(
            "[at]",
            "(at)",
            "[AT]",
            "(AT)",
            "[dot]",
            "(dot)",
            "[DOT]",
            "(DOT)",
            " dot ",
            " DOT ",
        ),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        _contains_any(":"),
    ),
    CandidateGenerator(
        "card",
        r"(?<![\w.+-])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4,6}(?:\1[0-9]{4,5}){1,2})(?!\w)",
        "has_digit",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w.+-])(?:\([0-9]{2,5}\)|[0-9])[0-9 ().-]{5,18}[0-9](?!\w)",
        "has_digit",
    ),
    CandidateGenerator(
        "mac",
        r"(?<![\w:-])[0-9A-Fa-f]{2}([:-])(?:[0-9A-Fa-f]{2}\1){4}[0-9A-Fa-f]{2}(?!\w)",
        "has_digit",
    ),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        "has_digit",
    ),
    CandidateGenerator(
        "national_id",
        r"(?<![\w.+-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        "has_digit",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w+/-])(?=[\w+/-]{16})[A-Za-z_+/-]*+[0-9][\w+/-]*+={0,2}",
        "has_digit",
    ),
    CandidateGenerator(
        "secret",
        r"(?<!\w)(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)",
        _contains_any("AKIA", "ASIA"),
    ),
    CandidateGenerator(
        "secret",
        r"""(?<=(?:[Pp]assword|PASSWORD) ?[:=] ?["']?)[^\s"']{5,256}[^\s"'.,;:!?)]""",
        _contains_any("assword", "ASSWORD"),
    ),
)


def candidates(text: str) -> str:
    """Return SQL for the array of all candidates in ``text``, with code point offsets and surrounding context."""
    all_candidates = (
        f"concat({', '.join(map(_candidate_spans_sql, CANDIDATE_GENERATORS))})"
    )
    return let(
        "whole",
        f"coalesce({text}, '')",
        let("has_digit", "whole rlike '[0-9]'", all_candidates),
    )


def _candidate_spans_sql(generator: CandidateGenerator) -> str:
    """Return SQL for one generator's candidates.

    Matches alternate with the gaps between them, so a cumulative sum of their lengths gives the match offsets.
    """
    pattern = regex_literal(generator.pattern)
    empty_array = f"cast(array() as array<{CANDIDATE_TYPE}>)"
    candidate = f"""named_struct(
        'kind', '{generator.kind}', 'start', ends[nth] - length(value), 'end', ends[nth],
        'is_strict', {generator.strict_test is not None}, 'value', value,
        'before', right(gaps[nth], {CONTEXT_BEFORE}), 'after', left(gaps[nth + 1], {CONTEXT_AFTER}))"""
    is_valid = generator.strict_test or "true"
    valid_candidates = f"array_compact(transform(found, (value, nth) -> if({is_valid}, {candidate}, null)))"
    end_offsets = prefix_scan(
        "transform(found, (value, nth) -> length(gaps[nth]) + length(value))", "{} + {}"
    )
    spans = let(
        "gaps", f"split(whole, {pattern})", let("ends", end_offsets, valid_candidates)
    )
    spans_or_empty = let(
        "found",
        f"regexp_extract_all(whole, {pattern}, 0)",
        f"if(size(found) = 0, {empty_array}, {spans})",
    )
    return f"if({generator.needs}, {spans_or_empty}, {empty_array})"
