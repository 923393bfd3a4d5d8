"""Generate small random tables of mostly edge cases. All values, even corrupt ones, are synthetic.

Values are sampled from short lists, so ties, duplicate keys and boundary values are common. The
data is skewed: one video accounts for about a third of the rows, as does one group of duplicates.
"""

import json
import random
from datetime import date, timedelta

from tests.support import timestamp_at

IDS = ["hot"] * 9 + [None, "", "a", "A", "a ", "é", "😀", "～", *"bcdefghijk"]
TITLES = [
    *[None, "", " ", "same", "same", "Same", "same ", "café", "café", "～"],
    *['say "hi" \\ \t\n', "😀" * 40, "x" * 2000, "null", "t1", "t2", "t3"],
]
PLATFORMS = ["youtube"] * 4 + ["klipvane", "YouTube", "youtube ", "", None]
COUNTRIES = ["US", "US", "MX", "JP", "us", "", None]
UPLOAD_DATES = [
    *["2025-03-10", "2025-03-20", "2025-03-21", "2025-03-09", "2024-02-29"] * 4,
    *[
        "2025/03/14",
        "20250315",
        "03/12/2025",
        "mAR 7, 2025",
        "Mar 13, 2025",
        " 2025-03-11 ",
    ],
    *[
        "0001-01-01",
        "1582-10-10",
        "2025-02-19",
        "2025-02-18",
        "0000-01-01",
        "2025-02-30",
    ],
    *[
        "2025-3-7",
        "2025-03-10\n",
        "\t2025-03-10",
        "March 7, 2025",
        "Foo 7, 2025",
        "13/01/2025",
    ],
    *["2025-03-10T00:00:00", "２０２５-03-10", "+2025-03-10", "2025", "", "  ", None],
]
VIEWS = [0, 0, -5, 1, 99, 100, 100, 9_900, 10_000, 99_999, 100_000, 10**6, 10**9, 2**40]
SMALL_COUNTS = [0, 0, 1, 2, 20, -3]
DURATIONS = [
    *["PT4M13S", "P0D", "P1W2DT3H", "PT90M"],
    *["PT", "P1M", "P1DT", "PT1.5S", "pt4m", "253", None],
]
COUNT_TEXTS = [
    *["0", "7", "7", "007", "1500", "9" * 17, None] * 6,
    *["", "1.2M", "-1", "7\n", "9" * 19],
]
TIMESTAMP_STRINGS = [
    *["2025-03-28T12:07:30Z", "2025-03-28T11:52:30.000000Z", "2025-03-28T06:00:00.5Z"],
    *["2025-03-28T24:00:00Z", "2025-02-30T00:00:00Z", "2025-03-28T12:00:00", "", None],
]
INVALID_PAYLOADS = [
    *[
        "",
        " ",
        "null",
        "42",
        '""',
        "[]",
        '[{"id": "a"}]',
        "junk",
        "{",
        '{"id": "a"',
        "{'id': 'a'}",
    ],
    *[
        '{"id": "a"} x',
        '{"id": "a"}{"id": "b"}',
        '{"id": "a"},{"id": "b"}',
        '{"id": "a"}]}',
    ],
    *['{"id": "a\nb"}', '{"id": "a"}],"x":[1', '{"id": "a\\x, "b": 1}'],
]
RAW_COUNTS = [*VIEWS, *VIEWS, None, "9", 1.5, 2.0, True, 2**63, -(2**64), [1], {"n": 1}]


def _random_timestamp(rng):
    hours = rng.choice([0, 0, 0, 1, 2, 3, 5, 11, 12, 13, 36, 37])
    minutes = rng.choice([0, 0, 1, 2, 3, 5, 10, 59])
    return timestamp_at(
        hours=hours, minutes=minutes, microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _drop_random_fields(rng, fields):
    return {name: value for name, value in fields.items() if rng.random() < 0.92}


def _with_duplicates(rng, rows):
    all_rows = (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 2)
    )
    return rng.sample(all_rows, len(all_rows))


def _texts(rng):
    return {
        "id": rng.choice(IDS),
        "title": rng.choice(TITLES),
        "platform": rng.choice(PLATFORMS),
        "country": rng.choice(COUNTRIES),
        "locality": rng.choice(["Desconocida", "  ", "\t", None]),
        "upload_date": rng.choice(UPLOAD_DATES),
        "extraction_date": rng.choice(TIMESTAMP_STRINGS),
    }


def _random_resource(rng, counts=COUNT_TEXTS):
    published_at = rng.choice(["2025-03-29T16:50:22Z", "😀" * 12, "soon", "", None])
    statistics = {
        name: rng.choice(counts) for name in ["viewCount", "likeCount", "commentCount"]
    }
    sections = {
        "id": rng.choice(IDS),
        "snippet": {"title": rng.choice(TITLES), "publishedAt": published_at},
        "statistics": statistics,
        "contentDetails": {"duration": rng.choice(DURATIONS)},
    }
    return _drop_random_fields(rng, sections)


def _random_poll(rng, poll_id):
    num_items = rng.choice([0, 1, 2, 5, 5, 9, 9, 150])
    items = [
        _random_resource(rng) if rng.random() < 0.95 else None for _ in range(num_items)
    ]
    return {
        "poll_id": poll_id,
        "extractor_id": rng.choice([1, 1, 1, 2, 2**40]),
        "region_code": rng.choice(["US", "us", "MX", ""]),
        "fetched_at": _random_timestamp(rng),
        "http_status": rng.choice([200] * 7 + [403, 403, 500, None]),
        "items": items if rng.random() < 0.95 else None,
    }


def _payload(rng):
    if rng.random() < 0.3:
        return rng.choice(INVALID_PAYLOADS)
    resource = _random_resource(rng, [*COUNT_TEXTS, 12, 12, 1.0, -4, True, [1]])
    if rng.random() < 0.3:
        section = rng.choice(["snippet", "statistics", "contentDetails", "Snippet"])
        resource[section] = rng.choice(
            ["", '{"title": "x"}', 3, None, [{"title": "x"}]]
        )
    return json.dumps(resource, ensure_ascii=rng.random() < 0.5)


def _random_snapshot(rng, snapshot_id):
    return {
        "snapshot_id": snapshot_id,
        **_texts(rng),
        "view_count": rng.choice(VIEWS),
        "like_count": rng.choice(SMALL_COUNTS),
        "dislike_count": rng.choice(SMALL_COUNTS),
        "comment_count": rng.choice(SMALL_COUNTS),
        "duration": rng.choice([None, -1, 0, 1, 60, 61, 1200, 1201]),
        "event_time": _random_timestamp(rng)
        - timedelta(days=rng.choice([0, 0, 0, 1, 7, 8, 9])),
    }


def _random_message(rng, offset, history):
    snapshot = (
        rng.choice(history) if rng.random() < 0.3 else _random_snapshot(rng, None)
    )
    fields = {
        **{name: snapshot[name] for name in _texts(rng)},
        "view_count": rng.choice(RAW_COUNTS),
        "like_count": rng.choice([*SMALL_COUNTS, "9", None]),
        "dislike_count": rng.choice([0, 0, 0, 1, False]),
        "comment_count": rng.choice(SMALL_COUNTS),
        "duration": rng.choice([*DURATIONS, 253, -1, 2.5]),
        rng.choice(["View_Count", "extra", 'a "key"']): rng.choice(
            [1, {"id": "inner"}, "x"]
        ),
    }
    payload = _drop_random_fields(rng, fields)
    text = json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    invalid_values = [
        None,
        b"\xff\xfe",
        b'{"id": "\xff"}',
        b"{}",
        *map(str.encode, INVALID_PAYLOADS),
    ]
    arrived_at = _random_timestamp(rng)
    delay = timedelta(seconds=rng.choice([0, 0, -5, 60, 120, 180, 7200]))
    return {
        "msg_offset": offset,
        "topic_partition": offset // 300,
        "event_time": (
            snapshot["event_time"] if snapshot["snapshot_id"] else arrived_at - delay
        ),
        "arrived_at": arrived_at,
        "value": rng.choice(invalid_values) if rng.random() < 0.15 else text.encode(),
    }


def _random_star(rng):
    days = [
        date(2025, 3, 10),
        date(2025, 3, 10),
        date(2025, 3, 9),
        date(2025, 3, 20),
        None,
    ]
    days += [date(2024, 2, 29), date(2025, 3, 2), None]
    dates = [
        {"id_fecha": 20 - n, "fecha": day, "dia": 1}
        | ({"mes": day.month, "anio": day.year} if day else {})
        for n, day in enumerate(days)
    ]
    platforms = ["youtube", "youtube", None, None, "", "unused"]
    videos = [
        {
            "id_video": 2 * n,
            "youtube_id": youtube_id,
            "title": rng.choice(TITLES),
            "country": rng.choice(COUNTRIES),
            "duration": rng.choice([None, None, 0, 99]),
        }
        for n, youtube_id in enumerate(
            ["hot", "hot", "hot", None, None, "", "a", "b", "b", *"cdvwxyz"]
        )
    ]
    facts = [
        {
            "id_fact": 2**33 + 3 * n,
            "id_video": rng.choice([0, 0, 0, 0, None, 31, 32, 33, *range(0, 32, 2)]),
            "id_fecha": rng.choice([20, 20, None, 21, *range(13, 21)]),
            "id_plataforma": rng.choice([0, 0, 0, None, 6, 7, *range(6)]),
            "engagement_score": rng.choice([None, 0, 100, 100, 101, -100, 2**35]),
            "view_count": [0, 1, -200, None][n % 4],
            "like_count": 0,
            "comment_count": 0,
        }
        for n in range(150)
    ]
    return {
        "dim_video": videos,
        "dim_fecha": dates,
        "dim_plataforma": [
            {"id_plataforma": n, "nombre": name} for n, name in enumerate(platforms)
        ],
        "fact_engagement": facts,
    }


def _random_request(rng, request_id):
    date_bounds = [
        None,
        date.min,
        date.max,
        *[date(2025, 3, day) for day in (7, 9, 10, 13, 14, 20, 21)],
    ]
    platforms = [rng.choice([*PLATFORMS, "unknown"]) for _ in range(rng.randrange(4))]
    return {
        "request_id": request_id,
        "date_from": rng.choice(date_bounds),
        "date_to": rng.choice(date_bounds),
        "platforms": platforms if rng.random() < 0.9 else None,
    }


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    history = [
        _random_snapshot(rng, snapshot_id)
        for snapshot_id in rng.sample(range(-300, 900), 600)
    ]
    history += [
        {**row, "snapshot_id": 2**40 + n}
        for n, row in enumerate(rng.sample(history, 30))
    ]
    messages = [
        _random_message(rng, offset, history) for offset in rng.sample(range(700), 500)
    ]
    messages += [
        {**row, "msg_offset": 2**40 + n, "arrived_at": _random_timestamp(rng)}
        for n, row in enumerate(rng.sample(messages, 40))
    ]
    board_titles = [*dict.fromkeys(TITLES[1:-2]), "only saved"]
    return {
        "chart_polls": [
            _random_poll(rng, poll_id) for poll_id in rng.sample(range(500), 120)
        ],
        "payload_lines": [
            {
                "line_id": n,
                "region_code": "MX",
                "landed_at": _random_timestamp(rng),
                "payload": _payload(rng),
            }
            for n in range(300)
        ],
        "topic_messages": _with_duplicates(rng, messages),
        "historical_events": _with_duplicates(rng, history),
        "board_entries": [
            {"title": title, "score": rng.choice([5, 100, 200])}
            for title in board_titles
        ],
        "explorer_requests": [
            _random_request(rng, request_id) for request_id in range(150)
        ],
        **_random_star(rng),
    }
