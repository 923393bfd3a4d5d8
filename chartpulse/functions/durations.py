"""Parsing of video lengths, which charts report as ISO-8601 durations."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when

_DURATION_PATTERN = r"\AP(?:\d{1,9}W)?(?:\d{1,9}D)?(?:T(?:\d{1,9}H)?(?:\d{1,9}M)?(?:\d{1,9}S)?)?(?<=[WDHMS])\z"
_SECONDS_PER_UNIT = {"W": 7 * 86_400, "D": 86_400, "H": 3_600, "M": 60, "S": 1}


def is_duration(text: Column) -> Column:
    """Check for exactly P[nW][nD][T[nH][nM][nS]]. Variable-length months and years are excluded."""
    return text.rlike(_DURATION_PATTERN)


def duration_seconds(text: Column) -> Column:
    """Convert a duration such as PT4M13S to seconds; return null for invalid input."""

    def extract_component(unit: str) -> Column:
        digits = regexp_extract(text, rf"(\d+){unit}", 1)
        return when(text.contains(unit), digits.cast("bigint")).otherwise(0)

    parts = [
        extract_component(unit) * seconds for unit, seconds in _SECONDS_PER_UNIT.items()
    ]
    return when(is_duration(text), reduce(add, parts))
