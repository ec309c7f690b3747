"""Synthetic labelled sentences for training the detector when no hand-labelled data is available.

To keep real PII out of the training set, Spark fills templates with random characters: `#` is a
digit, `%` a digit from 1 to 9, `~` a letter and `^` a hexadecimal digit. A trailing `!` is a Luhn
check digit.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.functions.expressions import nested_lit
from ludomart.llm.pii.candidates import extract_digits, luhn_checksum

# Formats that are PII unless the context indicates otherwise.
_UNAMBIGUOUS_FORMATS = {
    "email": [
        "~~~~ [at] ~~~~~~ [dot] com",
        "~~~.~~~~~(at)~~~~~.de",
        "~~~~~[at]~~~~~~.~~",
        "~~~~## at ~~~~~ dot org",
        "~~~~~~ AT ~~~~ DOT ~~~ DOT edu",
        "~~~~~ {at} ~~~~~.net",
        "~~~~~ @ ~~~~~~.com",
        "~~~é@~~~~~.fr",
        "~~~.~~~@~ü~~~~.de",
        "~~~~@~~~~~ dot com",
        "~~~~~.##@~~~~#.~~~~~~.com",
    ],
    "ip": [
        "1##[.]%#[.]1##[.]%",
        "%#.1##.%#[.]%#",
        "%#(.)%(.)1##(.)%#",
        "1## dot %# dot % dot 1##",
        "2001:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^",
        "2a0#:^^^:^^::^^^^:^",
        "fe80::^^^^:^^^^:^^^:^^^^",
        "2001:^^^::^",
    ],
    "card": [
        "4##############!",
        "5##############!",
        "4###########!",
        "37############!",
        "4###.####.####.###!",
        "5### #### #### ###!",
        "6011-####-####-###!",
        "4### - #### - #### - ###!",
        "34##.######.####!",
    ],
    "phone": [
        "(%##) ###-####",
        "(%##)###-####",
        "%##-###-####",
        "%##.###.####",
        "1-8##-###-####",
        "+1 (###) ###-####",
        "0% ## ## ## ##",
        "0%.##.##.##.##",
        "0%# #### ####",
        "(0%#) #### ####",
        "0%##/#######",
        "0049 ### #######",
        "+4#/###/######",
    ],
}
# Formats that are PII only if the context indicates it. The card formats simulate mistyped numbers.
_AMBIGUOUS_FORMATS = {
    "email": ["~~~~~ at ~~~~~~.com", "~~~~ at ~~~~~.org"],
    "card": [
        "4###############",
        "5### #### #### ####",
        "%###-####-####-####",
        "%###############",
    ],
    "phone": [
        "%#########",
        "0%#########",
        "%##-####",
        "%## ### ###",
        "%### ####",
        "%## ## ## ##",
    ],
}
# Formats that are never PII: dates, times, amounts, ranges, versions, ISBNs, MAC addresses and prose.
_HARD_NEGATIVE_FORMATS = [
    "20##-0%-1#",
    "20##-0%-2# 1#:##:##",
    "1#.0%.20##",
    "0%/1#/19##",
    "0%.0%.19##",
    "19##-20##",
    "19## 19## 20## 20##",
    "% ### ###",
    "%#.###.###",
    "%##.###.###.###.###",
    "%.########",
    "%#.######",
    "%.#.####",
    "%#.#.#####.###",
    "3##.4##.%##.%##",
    "978-%-###-#####-#",
    "978##########",
    "17###########",
    "1#:##:##",
    "^^:^^:^^:^^:^^:^^",
    "%# %# %# %#",
    "~~~~ at %.##",
    "~~~~~ at ~~~~.~~~~~",
    "~~~~ at ~~~ dot ~~",
    "~~~~~ at ~~~~ dot ~~~",
    "~~~ at ~~~~~ dot ~~~~~~",
    "%# @ %.##",
]
# Context that precedes a value.
_PII_PREFIXES = {
    "email": ["email: ", "Contact ", "write to ", "E-Mail ", "courriel : ", "correo "],
    "ip": ["IP ", "the server at ", "login from ", "host: ", "adresse ", "client "],
    "card": [
        "card number ",
        "Visa: ",
        "my credit card is ",
        "Kreditkarte ",
        "carte ",
        "tarjeta ",
    ],
    "phone": [
        "Tel. ",
        "call us on ",
        "Phone: ",
        "fax ",
        "Telefon ",
        "tél : ",
        "teléfono ",
        "mobile number ",
    ],
}
_NEUTRAL_PREFIXES = [
    "",
    "and ",
    "see ",
    "with ",
    "it was ",
    "und ",
    "pour ",
    "de la ",
    "~~~~~, ",
    "~~~.\n",
]
_NON_PII_PREFIXES = [
    "order ",
    "Invoice no. ",
    "serial number ",
    "tracking ID: ",
    "ref ",
    "SKU ",
    "version ",
    "?page=",
]
# Context that follows a value.
_SUFFIXES = ["", ".", ", ~~~~", " ~~~~~ ~~", "\n~~~", "). ~~~"]
_UNIT_SUFFIXES = [" EUR", " km", " bytes", " people", " views"]

_PLACEHOLDER_ALPHABETS = {
    "#": "0123456789",
    "%": "123456789",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "^": "0123456789abcdef",
}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate `count` rows of `text` and ground-truth `spans` of (kind, start, end). Deterministic for a given seed."""
    schema = "array<struct<kind: string, form: string, leads: array<string>, tails: array<string>>>"
    templates = _build_example_templates()
    template = nested_lit(templates, schema)[F.col("id") % len(templates)]

    def random_index(part_name: str, num_choices: Column, *salt: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed), "id", F.lit(part_name), *salt), num_choices
        ).cast("int")

    def generate_part(part_name: str, formats: Column) -> Column:
        def fill_placeholder(char: Column, position: Column) -> Column:
            alphabet = F.coalesce(
                F.try_element_at(
                    nested_lit(_PLACEHOLDER_ALPHABETS, "map<string, string>"), char
                ),
                char,
            )
            return alphabet.substr(
                random_index(
                    part_name, F.greatest(F.length(alphabet), F.lit(1)), position
                )
                + 1,
                F.lit(1),
            )

        return F.array_join(
            F.transform(
                F.split(formats[random_index(part_name, F.size(formats))], ""),
                fill_placeholder,
            ),
            "",
        )

    parts = spark.range(count).select(
        template["kind"].alias("kind"),
        generate_part("lead", template["leads"]).alias("lead"),
        generate_part("value", F.array(template["form"])).alias("value"),
        generate_part("tail", template["tails"]).alias("tail"),
    )
    check_digit = (
        10 - luhn_checksum(F.concat(extract_digits(F.col("value")), F.lit("0")))
    ) % 10
    span = F.struct(
        "kind",
        F.length("lead").alias("start"),
        (F.length("lead") + F.length("value")).alias("end"),
    )
    return parts.select(
        F.concat(
            "lead", F.replace("value", F.lit("!"), check_digit.cast("string")), "tail"
        ).alias("text"),
        F.array_compact(F.array(F.when(F.col("kind").isNotNull(), span))).alias(
            "spans"
        ),
    )


def _build_example_templates() -> list[dict]:
    """Pair each format with prefixes and suffixes to build positive and negative (null `kind`) example templates."""
    all_pii_prefixes = [
        prefix for prefixes in _PII_PREFIXES.values() for prefix in prefixes
    ]
    templates = []
    for pii_type, formats in _UNAMBIGUOUS_FORMATS.items():
        for fmt in formats:
            templates += [
                (pii_type, fmt, _PII_PREFIXES[pii_type], _SUFFIXES),
                (pii_type, fmt, _NEUTRAL_PREFIXES, _SUFFIXES),
            ]
    templates += [
        (None, fmt, _NON_PII_PREFIXES, _SUFFIXES)
        for fmt in _UNAMBIGUOUS_FORMATS["phone"]
        if fmt[0] not in "+("
    ]
    for pii_type, formats in _AMBIGUOUS_FORMATS.items():
        for fmt in formats:
            templates += [
                (pii_type, fmt, _PII_PREFIXES[pii_type], _SUFFIXES),
                (None, fmt, _NON_PII_PREFIXES, _SUFFIXES),
            ]
            templates += [
                (None, fmt, _NEUTRAL_PREFIXES, suffixes)
                for suffixes in (_SUFFIXES, _SUFFIXES + _UNIT_SUFFIXES)
            ]
    for prefixes in (_NEUTRAL_PREFIXES, all_pii_prefixes + _NON_PII_PREFIXES):
        templates += [
            (None, fmt, prefixes, _SUFFIXES + _UNIT_SUFFIXES[:1])
            for fmt in _HARD_NEGATIVE_FORMATS
        ]
    return [
        dict(zip(("kind", "form", "leads", "tails"), template))
        for template in templates
    ]
