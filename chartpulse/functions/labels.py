"""Label formatting for the dashboard's KPI cards."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    format_number,
    lit,
    pmod,
    substring,
    when,
)

# Title truncation and view count formatting for the cards.
TITLE_LABEL_LENGTH = 30
TITLE_LABEL_SUFFIX = "..."
VIEWS_LABEL_SUFFIX = " vistas"


def title_label(title: Column | str) -> Column:
    return concat(substring(title, 1, TITLE_LABEL_LENGTH), lit(TITLE_LABEL_SUFFIX))


def views_label(views: Column | str) -> Column:
    return concat(format_number(views, 0), lit(VIEWS_LABEL_SUFFIX))


def format_mean_label(total: Column, count: Column) -> Column:
    """Format `total / count` as an integer with thousands separators; null when `count` is 0.

    Rounds half to even using the integer remainder, since a double lacks the precision to
    distinguish an exact half from a nearby value.
    """
    remainder = pmod(total, count)
    quotient = call_function("div", total - remainder, count)
    rounds_up = remainder * 2 + pmod(quotient, 2) > count
    return when(count > 0, format_number(quotient + rounds_up.cast("bigint"), 0))
