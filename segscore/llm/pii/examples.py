"""Labelled training sentences for the standard detector. All values are synthetic.

PII values and non-PII look-alikes are generated from format masks (``shapes``), in which ``#`` stands for a digit,
``!`` for a digit from 2 to 9, ``~`` for a lowercase letter, ``^`` for an uppercase letter, ``*`` for a hexadecimal
digit and ``?`` for a letter or digit. A trailing ``&`` is a Luhn check digit.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.functions.constants import constant
from segscore.llm.pii.candidates import luhn_remainder

ALPHABETS = {
    "#": string.digits,
    "!": "23456789",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": "0123456789abcdef",
    "?": string.ascii_letters + string.digits,
}
GENERIC_PREFIXES = (
    "",
    "and then ",
    "as noted, ",
    "wie besprochen ",
    "voir aussi ",
    "lo siguiente ",
    "see (",
    "was so! ",
)
GENERIC_SUFFIXES = (
    "",
    ".",
    " and so on",
    ", which is new",
    " und mehr",
    "!! so",
    ")",
    "\nNext line",
)


class ExampleTemplate(NamedTuple):
    """Format masks for one PII ``kind`` (``None`` for negative examples) and the prefixes that may precede a value."""

    kind: str | None
    shapes: tuple[str, ...]
    lead_ins: tuple[str, ...]


EXAMPLE_TEMPLATES = (
    ExampleTemplate(
        "email",
        (
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~~.org",
            "~~~~## at ~~~~ dot net",
            "~~~~~~[at]~~~.~~~~.de",
        ),
        ("write to ", "E-mail: ", *GENERIC_PREFIXES),
    ),
    ExampleTemplate(
        "ip",
        (
            "2001:db8:****:****:****:***:****:****",
            "fe80::****:****:****:****",
            "2001:db8::***",
            "2001:db8:**::*:****",
        ),
        ("from IP ", "client address: ", *GENERIC_PREFIXES),
    ),
    ExampleTemplate(
        "card",
        ("37############&", "34## ###### ####&", "36###########&", "4###########&"),
        ("card number ", "Visa: ", "Karte ", *GENERIC_PREFIXES),
    ),
    # A mistyped card number fails the Luhn check but still leaks the remaining digits.
    ExampleTemplate(
        "card",
        ("#" * 16, "#### #### #### ####", "####-####-####-####"),
        ("card no. ", *GENERIC_PREFIXES),
    ),
    ExampleTemplate(
        "phone",
        (
            "(!##) !##-####",
            "!##-!##-####",
            "!##.!##.####",
            "0!# #### ####",
            "0! ## ## ## ##",
            "0!## #######",
        ),
        ("call ", "Tel. ", "phone: ", *GENERIC_PREFIXES),
    ),
    ExampleTemplate(
        "phone",
        ("!#########", "!##-####", "!## ### ###"),
        ("call me on ", "Tel: ", "mobile ", "fax "),
    ),
    ExampleTemplate(
        "mac",
        ("#*:**:**:**:**:**", "#*-**-**-**-**-**"),
        ("MAC ", "device ", *GENERIC_PREFIXES),
    ),
    ExampleTemplate(
        "iban",
        (
            "DE## #### #### #### #### ##",
            "GB##^^^^##############",
            "FR## #### #### #### #### #### ###",
            "ES" + "#" * 22,
        ),
        ("IBAN: ", "transfer to ", *GENERIC_PREFIXES),
    ),
    ExampleTemplate("national_id", ("###-##-####",), ("SSN ", *GENERIC_PREFIXES)),
    ExampleTemplate(
        "national_id",
        ("#########", "### ## ####"),
        ("SSN: ", "social security number "),
    ),
    ExampleTemplate(
        "secret",
        (
            "AKIA" + "^" * 16,
            "AKIA^^^#^^^^#^^^^^#^",
            "ghp_#" + "?" * 35,
            "sk-#" + "?" * 31,
            "xoxb-######-" + "?" * 24,
        ),
        ("key ", *GENERIC_PREFIXES),
    ),
    ExampleTemplate(
        "secret",
        (
            "#" + "*" * 31,
            "#" + "*" * 39,
            "#" + "*" * 63,
            "#" + "?" * 23,
            "???????/????#??????+??????????==",
        ),
        ('token = "', "api_key=", "secret: ", "Bearer ", "the access key is "),
    ),
    ExampleTemplate(
        "secret",
        ("^~~~~~##", "??????????", "~~~~~~~"),
        ("password: ", 'Password = "', "password="),
    ),
    ExampleTemplate(
        None,
        (
            "20##-0!-1#",
            "1#.0!.19##",
            "19##-20##",
            "19## 19## 20##",
            "(19##) 1##-!##",
            "1#:##:##",
            "20##-1#-0! 1#:##",
        ),
        ("on ", "call on ", "between ", *GENERIC_PREFIXES),
    ),
    ExampleTemplate(
        None,
        (
            "!######",
            "!#######",
            "!########",
            "! ### ###",
            "!# ### ###",
            "!.###.###",
            "!####.##",
            "#.########",
        ),
        ("about ", "total: ", "$", "population ", *GENERIC_PREFIXES),
    ),
    ExampleTemplate(
        None,
        ("1" + "#" * 9, "1" + "#" * 12, "20##0!1#1#####"),
        ("timestamp ", *GENERIC_PREFIXES),
    ),
    ExampleTemplate(
        None, ("978-#-###-#####-#", "!# !# !# !#", "!## !## !##"), GENERIC_PREFIXES
    ),
    ExampleTemplate(
        None,
        (
            "#" * 16,
            "#" * 13,
            "#" * 18,
            "###-###-####",
            "###-##-####",
            "#" * 9,
            "^^############",
            "####-####-####",
        ),
        (
            "order number ",
            "Invoice #",
            "tracking code: ",
            "ISBN ",
            "serial ",
            "part ",
            "ticket ",
            "ref. ",
        ),
    ),
    ExampleTemplate(
        None,
        ("!.##.####", "1#.#.#####.###", "!##.!##.3##.9##", "!.#.#.#.##"),
        ("version ", "build ", *GENERIC_PREFIXES),
    ),
    ExampleTemplate(
        None,
        (
            "#" + "*" * 39,
            "#" + "*" * 31,
            "#" + "*" * 63,
            "#*******-****-4***-****-************",
        ),
        ("commit ", "sha256: ", "checksum = ", *GENERIC_PREFIXES),
    ),
    ExampleTemplate(
        None,
        (
            "~~~~_~~~~~_~~~~~_v#",
            "~~~/~~~~~/20##/~~~~~~",
            "^~~~~^~~~~~^~~~~##",
            "~~~-~~~~-~~-~~~~~-20##",
            "abc::def",
        ),
        ("the key file ", "name = ", "example.", *GENERIC_PREFIXES),
    ),
    ExampleTemplate(
        None, ("dot ~~~~ at ~~~~~~.org", "dot ~~~~~~ at 1#.##"), ("the ", "one ")
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate (text, spans) rows with one synthetic value each; about one in eight is uppercased."""

    def random_index(n_choices: Column | int, *salts: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id", *salts), n_choices).cast("int")

    def random_choice(choices: Column, salt: str) -> Column:
        return choices[random_index(F.size(choices), F.lit(salt))]

    def fill_placeholder(char: Column, position: Column) -> Column:
        alphabet = F.try_element_at(constant(ALPHABETS, "map<string, string>"), char)
        return F.coalesce(
            F.substring(alphabet, random_index(F.length(alphabet), position) + 1, 1),
            char,
        )

    templates_type = (
        "array<struct<kind string, shapes array<string>, lead_ins array<string>>>"
    )
    templates = constant(
        [template._asdict() for template in EXAMPLE_TEMPLATES], templates_type
    )
    sampled_df = spark.range(0, n_examples, 1, 4).withColumn(
        "family", random_choice(templates, "family")
    )
    parts_df = sampled_df.withColumns(
        {
            "lead_in": random_choice(F.col("family.lead_ins"), "lead-in"),
            "value": F.array_join(
                F.transform(
                    F.split(random_choice(F.col("family.shapes"), "shape"), ""),
                    fill_placeholder,
                ),
                "",
            ),
            "ending": random_choice(
                constant(GENERIC_SUFFIXES, "array<string>"), "ending"
            ),
        }
    )
    check_digit = F.expr(f"string((10 - {luhn_remainder('concat(value, 0)')}) % 10)")
    text = F.concat("lead_in", F.replace("value", F.lit("&"), check_digit), "ending")
    start = F.length("lead_in")
    span = F.struct(
        "family.kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return parts_df.select(
        F.when(random_index(8, F.lit("capitals")) == 0, F.upper(text))
        .otherwise(text)
        .alias("text"),
        F.filter(F.array(span), lambda s: s["kind"].isNotNull()).alias("spans"),
    )
