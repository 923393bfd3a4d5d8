"""Boundary-value tests for the column expressions."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, lit

from chartpulse.functions import dates, labels, utc
from chartpulse.functions.durations import duration_seconds
from chartpulse.functions.scoring import ScoreWeights, engagement_score
from chartpulse.sources.messages import score_messages
from tests.support import make_df, make_message, collect_sorted_rows


def evaluate_on_values(spark, data_type, column_fn, values):
    """Apply `column_fn` to the values and return a mapping from input to result."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(collect_sorted_rows(df.select("value", column_fn(col("value")))))


def test_durations(spark):
    valid = {"PT4M13S": 253, "PT1H2M3S": 3723, "PT0S": 0, "P0D": 0, "P1DT2H": 93_600}
    valid |= {"PT90M": 5400, "P1W": 604_800, "P999999999W": 999_999_999 * 604_800}
    invalid = [
        "P",
        "PT",
        "P1DT",
        "P1M",
        "PT1.5S",
        "pt4m",
        "4:13",
        "PT1S\n",
        "PT1234567890S",
    ]
    expected = valid | dict.fromkeys(
        [*invalid, "PT1S2M", "PT٣S", "1,2,3,4,5", "", None]
    )
    assert evaluate_on_values(spark, "string", duration_seconds, expected) == expected


def test_strict_dates(spark):
    invalid = [
        "2025-02-29",
        "2025-3-7",
        " 2025-03-07",
        "2025-03-07T",
        "2025/03/07",
        "0000-01-01",
    ]
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys([*invalid, "", None])
    assert evaluate_on_values(spark, "string", dates.strict_date, expected) == expected


def test_lenient_date_parses_full_leap_year_in_all_formats(spark):
    days = map(
        date.fromordinal,
        range(date(2024, 1, 1).toordinal(), date(2025, 1, 1).toordinal()),
    )
    formats = ["%Y-%m-%d", " %Y/%m/%d ", "%Y%m%d", "%m/%d/%Y", "%b %d, %Y"]
    expected = {day.strftime(fmt).swapcase(): day for day in days for fmt in formats}
    expected |= {
        "Jan 7, 2024": date(2024, 1, 7),
        "Feb 30, 2024": None,
        "January 7, 2024": None,
    }
    assert evaluate_on_values(spark, "string", dates.lenient_date, expected) == expected


def test_timestamps_round_trip_regardless_of_time_zone(cluster_like):
    texts = ["2025-03-30T08:05:09.000120Z", "1969-12-31T23:59:59.999999Z"]

    def round_trip(text):
        return utc.format_timestamp(utc.parse_timestamp(text))

    assert evaluate_on_values(cluster_like, "string", round_trip, texts) == {
        text: text for text in texts
    }


def test_truncate_timestamp_rounds_down_before_epoch(cluster_like):
    def truncate_to_hour(text):
        return utc.truncate_timestamp(utc.parse_timestamp(text), utc.HOUR)

    actual = evaluate_on_values(
        cluster_like, "string", truncate_to_hour, ["1969-12-31T23:59:59.9Z"]
    )
    assert list(actual.values()) == [datetime(1969, 12, 31, 23, tzinfo=timezone.utc)]


def test_mean_labels_round_half_to_even(spark):
    expected = {
        5: "2",
        7: "4",
        -5: "-2",
        2_469_135: "1,234,568",
        2**62 + 1: f"{2**61:,}",
    }
    actual = evaluate_on_values(
        spark, "bigint", lambda total: labels.format_mean_label(total, lit(2)), expected
    )
    assert actual == expected


def test_title_labels_count_code_points(spark):
    expected = {"😀" * 31: "😀" * 30 + "...", "": "...", None: None}
    assert evaluate_on_values(spark, "string", labels.title_label, expected) == expected


def test_engagement_scores(spark):
    columns = ["view_count", "like_count", "comment_count", "dislike_count"]
    counts_df = spark.createDataFrame([(1000, 10, 1, 7), (1, 2**62, 0, 0)], columns)
    custom_weights = ScoreWeights(
        views=2, likes=0, comments=1, dislikes=-1, assumed_retention=1
    )
    scores_df = counts_df.select(engagement_score(), engagement_score(custom_weights))
    assert collect_sorted_rows(scores_df) == [(None, 4), (1160, 1996)]


# Synthetic messages covering malformed payloads and type mismatches.
@pytest.mark.parametrize(
    "value, decoded",
    [
        (b'{"id": "a", "view_count": 9, "duration": "PT4M13S"}', ("a", 9, 253, 109)),
        (b'{"id": "a", "view_count": -9, "duration": 253}', ("a", -9, 253, 91)),
        (b'{"view_count": "9", "id": "a", "duration": "253"}', ("a", 0, None, 100)),
        (b'{"view_count": 2.0, "id": "a"}', ("a", 0, None, 100)),
        (b'{"view_count": 9223372036854775808, "id": "a"}', ("a", 0, None, 100)),
        (b'{"View_Count": 9, "ID": "a", "x": {"id": "b"}}', (None, 0, None, 100)),
        (
            b'{"id": "a", "view_count": 9, "view_count": true, "id": "b"}',
            ("b", 0, None, 100),
        ),
        (b'{"id": "a", "view_count": 9', (None, 0, None, 100)),
        (b'{"id": "a", "view_count": 9} junk', (None, 0, None, 100)),
        (b'[{"id": "a", "view_count": 9}]', (None, 0, None, 100)),
        (b'{"id": "\xff", "view_count": 9}', (None, 0, None, 100)),
        (None, (None, 0, None, 100)),
    ],
)
def test_message_decoding(spark, value, decoded):
    topic_df = make_df(spark, "topic_messages", [make_message(0) | {"value": value}])
    columns = ["id", "view_count", "duration", "engagement_score"]
    assert collect_sorted_rows(score_messages(topic_df), *columns) == [decoded]
