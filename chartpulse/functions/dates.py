"""Upload date parsing: strict for the warehouse, lenient for the dashboard."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, trim, try_to_date, when

# Date formats used by the sources, as name -> (full-match regex, Spark datetime pattern).
DATE_FORMATS = {
    "iso": (r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    "slashed": (r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    "compact": (r"\d{8}", "yyyyMMdd"),
    "month_first": (r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    "named": (r"[A-Za-z]{3} \d\d?, \d{4}", "MMM d, yyyy"),
}


def _matches_format(text: Column, format_name: str) -> Column:
    regex, _ = DATE_FORMATS[format_name]
    # Reject the invalid year 0000, which Spark accepts. Every format starts or ends with the year.
    return text.rlike(rf"\A(?!0000){regex}(?<!0000)\z")


def strict_date(text: Column) -> Column:
    """Parse a valid date in exactly yyyy-MM-dd format; return null otherwise."""
    return when(_matches_format(text, "iso"), text.try_cast("date"))


def is_invalid_date(text: Column) -> Column:
    """Return true if `text` is non-null and fails strict date parsing."""
    return text.isNotNull() & strict_date(text).isNull()


def lenient_date(text: Column) -> Column:
    """Trim and parse a valid date in any of the `DATE_FORMATS`; return null otherwise."""
    trimmed = trim(text)
    fallbacks = [
        when(_matches_format(trimmed, format_name), try_to_date(trimmed, pattern))
        for format_name, (_, pattern) in DATE_FORMATS.items()
        if format_name != "iso"
    ]
    return coalesce(strict_date(trimmed), *fallbacks)


def date_form(text: Column, parsed: Column) -> Column:
    """Return the format name, 'missing' or 'invalid'. `parsed` is `lenient_date(text)`."""
    trimmed = trim(text)
    detected = when(trimmed.isNull() | (trimmed == ""), "missing").when(
        parsed.isNull(), "invalid"
    )
    for format_name in DATE_FORMATS:
        detected = detected.when(_matches_format(trimmed, format_name), format_name)
    return detected
