"""Edge-case tests for each job, with hand-computed expected results."""

from datetime import date

import pytest

from chartpulse.jobs import JOBS
from tests.support import (
    timestamp_at,
    item,
    make_message,
    make_poll,
    collect_sorted_rows,
    make_snapshot,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path / job_name, **tables)
    )


def test_gap_of_exactly_120_seconds_is_an_outage(run):
    polls = [
        make_poll(0, [item("a")]),
        make_poll(1, None, http_status=403, fetched_at=timestamp_at(seconds=30)),
        make_poll(2, [], fetched_at=timestamp_at(seconds=60)),
        make_poll(3, [item("a")], fetched_at=timestamp_at(seconds=120)),
        make_poll(
            4, [item("a")], fetched_at=timestamp_at(seconds=240, microseconds=-1)
        ),
        make_poll(50, None, http_status=None),
    ]
    outages_df = run("extractor_outages", chart_polls=polls)
    assert collect_sorted_rows(outages_df) == [
        (3, 1, timestamp_at(), timestamp_at(seconds=120), 2, 1)
    ]


def test_clock_skew_rounds_half_up_to_nearest_15_minutes(run):
    extraction_times = [
        "12:07:30Z",
        "12:07:29.999999Z",
        "11:52:30Z",
        "11:52:29.9Z",
        "12:00:00",
    ]
    history = [
        make_snapshot(
            n,
            event_time=timestamp_at(),
            country="US",
            extraction_date=f"2025-03-28T{extraction_time}",
        )
        for n, extraction_time in enumerate(extraction_times)
    ]
    assert collect_sorted_rows(
        run("extractor_clock_skew", historical_events=history)
    ) == [
        ("US", None, 1, 0.2),
        ("US", -15, 1, 0.2),
        ("US", 0, 2, 0.4),
        ("US", 15, 1, 0.2),
    ]


def test_median_of_four_rates_averages_middle_two(run):
    # The median of 100, 900, 300 and 700 is 500, so a rate of 1,500 does not exceed the 3x threshold.
    history = [
        make_snapshot(
            10 * final_views + hour,
            id=video,
            event_time=timestamp_at(hours=hour),
            view_count=views,
        )
        for video, final_views in [("spike", 3502), ("none", 3501)]
        for hour, views in enumerate([1, 101, 1001, 1301, 2001, final_views])
    ]
    spikes_df = run("virality_spikes", historical_events=history)
    assert collect_sorted_rows(spikes_df) == [
        ("spike", timestamp_at(hours=5), 1501.0, 500.0)
    ]


def test_time_to_trend_uses_discrete_percentiles_and_allows_negatives(run):
    upload_dates = [
        "2025-03-29",
        "2025-03-26",
        "2025-03-23",
        "2025-03-08",
        "2025-02-30",
    ]
    history = [
        make_snapshot(n, id=str(n), upload_date=day)
        for n, day in enumerate(upload_dates)
    ]
    history.append(make_snapshot(9, id="0", event_time=timestamp_at(days=2)))
    assert collect_sorted_rows(run("time_to_trend", historical_events=history)) == [
        ("youtube", 4, 2, 20, 1.25)
    ]


def test_null_item_occupies_a_rank_and_duplicate_video_keeps_first_rank(run):
    charts = [
        map(item, "abcd"),
        [item("b"), None, item("c"), item("a"), item("b"), item("e")],
    ]
    polls = [make_poll(n, list(chart)) for n, chart in enumerate(charts)]
    assert collect_sorted_rows(run("chart_rank_moves", chart_polls=polls)) == [
        (1, "a", 4, 1, "down"),
        (1, "b", 1, 2, "up"),
        (1, "d", None, 4, "left"),
        (1, "e", 6, None, "entered"),
    ]
    video_stats_df = run("chart_video_careers", chart_polls=polls).where("id = 'b'")
    assert collect_sorted_rows(video_stats_df) == [
        ("US", "b", 2, 1, 1, 1.5, timestamp_at(), timestamp_at(minutes=1))
    ]


def test_polls_are_classified_as_reordered_updated_or_unchanged(run):
    a = item("a", 1)
    updated_a = item("a", 2)
    b = item("b", 1)
    polls = [
        make_poll(n, chart)
        for n, chart in enumerate([[a, b], [a, b], [], [updated_a, b], [b, updated_a]])
    ]
    assert collect_sorted_rows(run("extractor_poll_freshness", chart_polls=polls)) == [
        ("US", 3, 1, 1, 1)
    ]


def test_video_with_changing_upload_date_and_title(run):
    observations = [
        (0, "A", 10, "01"),
        (2, "A", 30, "01"),
        (24, "B", 40, "02"),
        (25, "B", 90, "02"),
    ]
    history = [
        make_snapshot(
            hour, event_time=timestamp_at(hours=hour), title=title, view_count=views
        )
        | {"upload_date": f"2025-03-{day}", "country": "US" if hour else " us"}
        for hour, title, views, day in observations
    ]
    history.append(make_snapshot(1, id="b", platform=None))

    def collect_job_rows(job_name):
        return collect_sorted_rows(run(job_name, historical_events=history))

    assert collect_job_rows("title_edit_effects") == [
        ("a", 1, timestamp_at(hours=24), "A", "B", 10.0, 50.0)
    ]
    assert collect_job_rows("warehouse_split_videos") == [
        ("a", "youtube", 2, date(2025, 3, 1), 140)
    ]
    assert collect_job_rows("history_name_variants") == [("country", " us", 1, "US")]
    cohort_date = date(2025, 3, 28)
    assert collect_job_rows("debut_cohort_retention") == [
        (cohort_date, 0, 2, 1.0),
        (cohort_date, 1, 1, 0.5),
    ]
    assert collect_job_rows("warehouse_fact_staleness") == [
        (date(2025, 3, 1), "youtube", 1, 1, 110, 130, 110 / 130),
        (date(2025, 3, 2), "youtube", 1, 1, 140, 190, 140 / 190),
    ]
    assert collect_job_rows("warehouse_point_in_time_report") == [
        ("a", 1, "A", timestamp_at(), "B", 1, 110),
        ("a", 2, "B", timestamp_at(hours=24), "B", 1, 140),
    ]


def test_point_in_time_join_picks_latest_version_on_timestamp_tie(run):
    history = [
        make_snapshot(1, platform="early", event_time=timestamp_at(seconds=-1)),
        make_snapshot(2, title="brief", event_time=timestamp_at()),
        make_snapshot(3, title="lasting", event_time=timestamp_at()),
    ]
    report_df = run("warehouse_point_in_time_report", historical_events=history)
    assert collect_sorted_rows(report_df, "version_no", "title", "facts") == [
        (0, None, 1),
        (2, "lasting", 1),
    ]


def test_rising_terms_count_distinct_videos_within_seven_day_lookback(run):
    day_offsets_by_video = {
        "a": [-8, 0],
        "b": [-7, -1, 0],
        "c": [-1],
        "d": [-1],
        "e": [-2],
    }
    titles = {"a": "Cat, cat", "b": "CAT5"}
    history = [
        make_snapshot(
            100 * ord(video) + day_offset, id=video, title=titles.get(video, "")
        )
        | {"event_time": timestamp_at(days=day_offset)}
        for video, day_offsets in day_offsets_by_video.items()
        for day_offset in day_offsets
    ]
    rising_terms_df = run("rising_title_terms", historical_events=history)
    assert collect_sorted_rows(rising_terms_df) == [
        (None, date(2025, 3, 28), 1, "cat", 2, 1, 2 * 5 / (2 * 2))
    ]


def test_measure_audit_classifies_invalid_measures(run):
    measures = [(1, 101), (1, 102), (-1, 99), (None, 100)]
    facts = [
        {"id_fact": n, "view_count": views, "like_count": 0, "comment_count": 0}
        | {"engagement_score": score}
        for n, (views, score) in enumerate(measures)
    ]
    violations = collect_sorted_rows(
        run("warehouse_measure_audit", fact_engagement=facts), "id_fact", "problem"
    )
    assert violations == [
        (1, "wrong_score"),
        (2, "negative_count"),
        (3, "missing_measure"),
    ]


def test_crafted_json_does_not_bypass_validation(run):
    # The corrupt payloads are synthetic.
    spoofed_sentinel_json = '{"id":"x"},{"_end_of_text":"y"}]} junk'
    payloads = [
        spoofed_sentinel_json,
        '{"statistics":{"viewCount":-0}}',
        r'{"snippet":{"title":"\"viewCount\":-0,"},"statistics":{"viewCount":0}}',
    ]
    lines = [
        {
            "line_id": n,
            "region_code": "US",
            "landed_at": timestamp_at(),
            "payload": payload,
        }
        for n, payload in enumerate(payloads)
    ]
    assert collect_sorted_rows(
        run("payload_file_ingest", payload_lines=lines), "status", "title"
    ) == [
        ("bad_count", None),
        ("malformed", None),
        ("ok", '"viewCount":-0,'),
    ]

    values = [spoofed_sentinel_json, '{"id":"x","view_count":{"k":1,"k":2}}']
    messages = [
        make_message(n) | {"value": value.encode()} for n, value in enumerate(values)
    ]
    rejected = collect_sorted_rows(
        run("message_quarantine", topic_messages=messages), "msg_offset", "reason"
    )
    assert rejected == [(0, "unreadable"), (1, "bad_count")]


def test_minute_peak_windows_are_end_exclusive_and_include_late_rows(run):
    last_microsecond = timestamp_at(minutes=1, microseconds=-1)
    history = [
        make_snapshot(1, event_time=timestamp_at(minutes=1), title="t", view_count=7),
        make_snapshot(2, event_time=timestamp_at(hours=5), title="t", comment_count=1),
        make_snapshot(3, event_time=timestamp_at(), title="t", view_count=20),
        make_snapshot(
            4, event_time=last_microsecond, title="t", view_count=11, like_count=2
        ),
        make_snapshot(5, event_time=last_microsecond, id=None),
    ]
    assert collect_sorted_rows(
        run("history_minute_peaks", historical_events=history)
    ) == [
        (timestamp_at(), timestamp_at(minutes=1), None, None, 100),
        (timestamp_at(), timestamp_at(minutes=1), "a", "t", 121),
        (timestamp_at(minutes=1), timestamp_at(minutes=2), "a", "t", 107),
        (timestamp_at(hours=5), timestamp_at(hours=5, minutes=1), "a", "t", 110),
    ]


def test_tenure_is_stale_from_first_hour_starting_after_last_snapshot(run):
    history = [
        make_snapshot(
            1,
            event_time=timestamp_at(hours=1, microseconds=-1),
            title="gone",
            view_count=50,
        ),
        make_snapshot(2, event_time=timestamp_at(), title="rising", view_count=10),
        make_snapshot(
            3, event_time=timestamp_at(hours=1), title="rising", view_count=90
        ),
        make_snapshot(4, event_time=timestamp_at(hours=3), title="new", view_count=70),
        make_snapshot(5, event_time=timestamp_at(hours=3), title=None, view_count=999),
    ]
    assert collect_sorted_rows(
        run("leaderboard_tenures", historical_events=history)
    ) == [
        ("gone", 3, 2, 1, timestamp_at(hours=1), timestamp_at(hours=4)),
        ("new", 1, 0, 2, timestamp_at(hours=4), timestamp_at(hours=4)),
        ("rising", 3, 1, 1, timestamp_at(hours=1), timestamp_at(hours=4)),
    ]
