"""Candidate generation and feature extraction for PII spans.

A *base* generator pairs a strict regex with a validation check, and its valid matches are always treated
as PII. The other generators use high-recall patterns to cover alternative formats. Their spans overlap,
and most are false positives (dates, amounts or serial numbers) that the classifier must reject.

All patterns run in linear time and cannot overflow the stack: quantifiers are possessive or bounded,
and a lookbehind prevents a failed match from being retried within the same run of characters.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludomart.functions.expressions import let
from ludomart.llm.support.running import exclusive_scan

PII_TYPES = ("email", "ip", "card", "phone")

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 16
_DIGIT_PATTERN = "[0-9]"
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT_PATTERN = r"(?: ?@ ?| ?[\[({](?i:at)[\])}] ?| (?i:at) )"
_DOT_PATTERN = r"(?:\.| ?[\[({](?i:dot|\.)[\])}] ?| (?i:dot) )"
_NOT_AFTER_WORD = r"(?<![0-9A-Za-z])"
_NOT_BEFORE_WORD = r"(?![0-9A-Za-z])"

# Keywords before a span that indicate each PII type, in English, German, French and Spanish.
_CONTEXT_KEYWORDS = {
    "email": r"e-?mail|mail|contact|write|reach|kontakt|courriel|correo",
    "ip": r"ip|ipv[46]|host|server|serveur|servidor|address|adresse|client|login|ping|gateway",
    "card": r"card|visa|mastercard|amex|credit|debit|cc|kreditkarte|karte|carte|tarjeta",
    "phone": r"phone|tel|telephone|call|mobile|cell|fax|whatsapp|telefon|handy|tél|téléphone|teléfono|móvil",
}
# Keywords before a number, and units after it, that indicate it is not PII.
_NON_PII_KEYWORDS = r"order|invoice|isbn|sku|serial|version|build|section|ref|id|tracking|total|price|date|timestamp"
_UNIT_KEYWORDS = r"eur|usd|kg|km|bytes|ms|people|views|units"


@dataclass(frozen=True)
class CandidateGenerator:
    """A rule that finds leftmost matches of `pattern` that pass `check`. The cheaper `trigger` regex prefilters texts."""

    kind: str
    trigger: str
    pattern: str
    check: Callable[[Column], Column] = lambda _: F.lit(True)
    base: bool = False


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_checksum(digits: Column) -> Column:
    """Return the Luhn sum of a digit string modulo 10, which is 0 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    weighted_digits = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit(_DIGIT_PATTERN), 0), weight_digit
    )
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, digit: acc + digit) % 10


def _is_ip(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$")


def _is_card(value: Column) -> Column:
    return F.length(extract_digits(value)).between(14, 19) & (
        luhn_checksum(extract_digits(value)) == 0
    )


def _is_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(10, 15)


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        base=True,
    ),
    CandidateGenerator(
        "ip",
        _DIGIT_PATTERN,
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ip,
        base=True,
    ),
    CandidateGenerator(
        "card", _DIGIT_PATTERN, r"[0-9](?:[\x20-]?[0-9])++", _is_card, base=True
    ),
    CandidateGenerator(
        "phone", _DIGIT_PATTERN, r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, base=True
    ),
    # Internationalized email addresses, and addresses obfuscated to evade crawlers.
    CandidateGenerator(
        "email",
        r"[@(\[{ ](?:(?<=@)|(?i:at[\])}]|at [a-z0-9-]++\.[a-z]|dot[\])} ]))",
        rf"(?<![\p{{L}}0-9._%+-])[\p{{L}}0-9._%+-]++{_AT_PATTERN}[\p{{L}}0-9-]++(?:{_DOT_PATTERN}[\p{{L}}0-9-]++)++",
    ),
    # IPv4 addresses that are defanged (bracketed dots) or followed by a port, and IPv6 addresses.
    CandidateGenerator(
        "ip",
        _DIGIT_PATTERN,
        rf"(?=[0-9]){_NOT_AFTER_WORD}[0-9]{{1,3}}(?:{_DOT_PATTERN}[0-9]{{1,3}}){{3}}{_NOT_BEFORE_WORD}",
    ),
    CandidateGenerator(
        "ip",
        ":[0-9A-Fa-f:]",
        r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
    ),
    # Contiguous or grouped card numbers, even when followed by other numbers.
    CandidateGenerator(
        "card",
        _DIGIT_PATTERN,
        rf"(?=[0-9]){_NOT_AFTER_WORD}(?:[0-9]{{13,19}}|[0-9]{{4}}(?:(?:[ .-]{{1,3}}[0-9]{{4}}){{3}}"
        rf"|[ .-][0-9]{{6}}[ .-][0-9]{{4,5}})){_NOT_BEFORE_WORD}",
    ),
    # Phone numbers in North American format, and generic short sequences of digit groups.
    CandidateGenerator(
        "phone",
        _DIGIT_PATTERN,
        rf"(?=[0-9+(]){_NOT_AFTER_WORD}(?:\+?1[ .-])?(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}"
        + _NOT_BEFORE_WORD,
    ),
    CandidateGenerator(
        "phone",
        _DIGIT_PATTERN,
        rf"(?=[0-9+(][0-9 ()./-]{{6}}){_NOT_AFTER_WORD}(?:\([0-9]{{2,5}}\)|\+?[0-9]{{1,12}}+)"
        rf"(?:[ ./-][0-9]{{2,8}}+){{0,5}}{_NOT_BEFORE_WORD}",
        lambda value: F.length(extract_digits(value)).between(7, 15),
    ),
)


def candidates(text: Column) -> Column:
    """Return an array of candidate structs with kind, start, end, `base`, `value` and the context `before` and `after`.

    Offsets are 0-based code point positions, with an exclusive end. Matches that fail their check are dropped.
    """
    splits_by_trigger: dict[str, list[Column]] = {}
    for generator in CANDIDATE_GENERATORS:
        splits_by_trigger.setdefault(generator.trigger, []).append(
            _split_on_matches(text, generator)
        )
    triggered_splits = [
        F.when(text.rlike(trigger), F.array(*splits))
        for trigger, splits in splits_by_trigger.items()
    ]
    splits = F.array_compact(F.flatten(F.array_compact(F.array(*triggered_splits))))
    return F.flatten(F.transform(splits, _compute_match_offsets))


def features(candidate: Column) -> Column:
    """Return an array of small integer features describing a candidate's format and surrounding context."""
    value = candidate["value"]
    pii_type = candidate["kind"]
    before = F.lower(candidate["before"])
    after = F.lower(candidate["after"])
    digits = extract_digits(value)
    has_context_keyword = F.lit(False)
    for type_name, keywords in _CONTEXT_KEYWORDS.items():
        has_context_keyword = F.when(
            pii_type == type_name,
            before.rlike(_build_preceding_words_pattern(keywords)),
        ).otherwise(has_context_keyword)
    count_patterns = (r"[0-9]+", r"\p{L}", r"\.", "-", " ", "/", ":", r"[\[({]")
    format_patterns = (
        "@",
        "::",
        r"^(?:\+|00)",
        r"^\(?0",
        r"^(?:[45]|3[47]|6011)",
        r"^(?:19|20)[0-9]{2}[ ./-]",
        r"^[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2}",
        r"^[0-9]{1,3}(?:[ .][0-9]{3})+$",
        r"[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}$",
        r"(?i)\Wdot\W",
        r"(?i)\W(?:com|org|net|edu|gov|info|io|de|fr|es|uk)$",
    )
    feature_cols = [
        *(pii_type == type_name for type_name in PII_TYPES),
        F.length(value),
        F.length(digits),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in count_patterns),
        *(value.rlike(pattern) for pattern in format_patterns),
        (pii_type == "card") & (luhn_checksum(digits) == 0),
        _is_ip(F.regexp_replace(value, "[^0-9]+", ".")),
        has_context_keyword,
        before.rlike(_build_preceding_words_pattern(_NON_PII_KEYWORDS)),
        before.rlike(r"(?:[0-9][.,:/-]|[#$€£=_/])\z"),
        after.rlike(rf"^(?:[.,:/-][0-9]| ?(?:{_UNIT_KEYWORDS})\b)"),
    ]
    return F.array(*(column.cast("int") for column in feature_cols))


def _build_preceding_words_pattern(keywords: str) -> str:
    return rf"(?<!\p{{L}})(?:{keywords})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+\z"


def _split_on_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return a struct of a generator's `matches`, their `valid` flags and the surrounding `gaps`, or null if none match."""

    def build_split(matches: Column) -> Column:
        split = F.struct(
            F.lit(generator.kind).alias("kind"),
            F.lit(generator.base).alias("base"),
            matches.alias("matches"),
            F.transform(matches, generator.check).alias("valid"),
            F.split(text, generator.pattern).alias("gaps"),
        )
        return F.when(F.size(matches) > 0, split)

    return let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), build_split)


def _compute_match_offsets(cut: Column) -> Column:
    """Convert the result of `_split_on_matches` to an array of valid candidates with offsets.

    Spark's regex extraction returns no offsets, so they are derived from a prefix sum of gap and match lengths.
    """
    matches, gaps = cut["matches"], cut["gaps"]
    segment_lengths = F.transform(
        matches, lambda match, index: F.length(gaps[index]) + F.length(match)
    )

    def build_candidate(gap_start: Column, index: Column) -> Column:
        start = gap_start + F.length(gaps[index])
        candidate = F.struct(
            cut["kind"].alias("kind"),
            start.alias("start"),
            (start + F.length(matches[index])).alias("end"),
            cut["base"].alias("base"),
            matches[index].alias("value"),
            F.right(gaps[index], F.lit(_CONTEXT_BEFORE)).alias("before"),
            F.left(gaps[index + 1], F.lit(_CONTEXT_AFTER)).alias("after"),
        )
        return F.when(cut["valid"][index], candidate)

    return F.array_compact(
        F.transform(exclusive_scan(segment_lengths, add), build_candidate)
    )
