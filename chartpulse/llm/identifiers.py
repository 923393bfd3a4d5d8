"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    struct,
    transform,
    when,
)

from chartpulse.llm.spans import find_match_spans

SPANS_SCHEMA = "array<struct<start:int,rank:int,end:int,kind:string,value:string,replacement:string>>"

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class IdentifierType(NamedTuple):
    """Detection and normalisation rules for one type of identifier.

    `canonical` normalises a match for comparison, returning null if the match is invalid.
    `hint` is a cheap prefilter that must pass for any text containing a valid match.
    """

    name: str
    pattern: str
    canonical: Callable[[Column], Column]
    hint: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _normalise_ip_address(value: Column) -> Column:
    return when(value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), value)


def _normalise_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = _extract_digits(value)
    terms = transform(
        regexp_extract_all(reverse(digits), lit("."), 0), compute_luhn_term
    )
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return when(length(digits).between(14, 19) & passes_luhn, digits)


def _normalise_phone_number(value: Column) -> Column:
    return when(length(_extract_digits(value)).between(10, 15), _extract_digits(value))


# The possessive quantifiers and lookbehinds don't change what matches. They keep matching linear
# and avoid stack overflows on long runs of letters or digits.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lower,
        lambda text: text.contains("@"),
    ),
    IdentifierType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _normalise_ip_address,
        lambda text: text.rlike(r"\.[0-9]++\.[0-9]"),
    ),
    IdentifierType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _normalise_card_number,
        lambda text: text.rlike(r"[0-9][\x20\-0-9]{13}"),
    ),
    IdentifierType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _normalise_phone_number,
        lambda text: text.contains("+"),
    ),
)
# A match of any identifier type contains at least one of these characters.
_PREFILTER_PATTERN = "[0-9@]"


def empty_spans() -> Column:
    return array().cast(SPANS_SCHEMA)


def span(
    match: Column, rank: int, kind: Column, value: Column, replacement: Column
) -> Column:
    """Build one element of `SPANS_SCHEMA`. Spans sort by `start`, then by `rank`."""
    return struct(
        match["start"].alias("start"),
        lit(rank).alias("rank"),
        match["end"].alias("end"),
        kind.alias("kind"),
        value.alias("value"),
        replacement.alias("replacement"),
    )


def find_spans_of_type(text: Column, id_type: IdentifierType, rank: int) -> Column:
    """Find the leftmost non-overlapping matches of one identifier type and keep the valid ones."""
    name = lit(id_type.name)
    placeholder = lit(f"[{id_type.name.upper()}]")
    matches = transform(
        find_match_spans(text, id_type.pattern),
        lambda match: span(
            match, rank, name, id_type.canonical(match["value"]), placeholder
        ),
    )
    valid_matches = F.filter(matches, lambda match: match["value"].isNotNull())
    return when(id_type.hint(text), valid_matches).otherwise(empty_spans())


def find_identifier_spans(text: Column) -> Column:
    """Return the sorted spans of all `IDENTIFIER_TYPES`. Spans of different types may overlap."""
    spans = concat(
        *[
            find_spans_of_type(text, id_type, rank)
            for rank, id_type in enumerate(IDENTIFIER_TYPES)
        ]
    )
    return when(text.rlike(_PREFILTER_PATTERN), sort_array(spans)).otherwise(
        empty_spans()
    )
