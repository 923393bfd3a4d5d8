"""Helpers for building test tables and comparing results."""

import json
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from chartpulse.cli import main
from chartpulse.schemas import TABLE_SCHEMAS, TOPIC
from chartpulse.sources.tables import BATCH_BYTES_SETTING, table_bytes
from chartpulse.specs import spec_sql

START = datetime(2025, 3, 28, 12, tzinfo=timezone.utc)

# Force the query plans used on large data, in a time zone with a fractional-hour UTC offset.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "America/St_Johns",
}


def two_batch_settings(spark, data_dir):
    """Return settings that make the stored topic exceed one batch, as it would in production."""
    return {BATCH_BYTES_SETTING: str(table_bytes(spark, data_dir, TOPIC) // 2 + 1)}


def timestamp_at(**offset):
    return START + timedelta(**offset)


def make_snapshot(snapshot_id, **fields):
    """Build a history row, overriding the defaults with `fields`."""
    counts = dict.fromkeys(
        ["view_count", "like_count", "dislike_count", "comment_count"], 0
    )
    defaults = {"id": "a", "platform": "youtube", "upload_date": "2025-03-01", **counts}
    return {
        "snapshot_id": snapshot_id,
        "event_time": timestamp_at(seconds=snapshot_id),
        **defaults,
        **fields,
    }


def make_message(offset, arrived_at=START, event_time=None, **fields):
    """Build a topic row with `fields` as its JSON-encoded value."""
    return {
        "msg_offset": offset,
        "topic_partition": 0,
        "arrived_at": arrived_at,
        "event_time": event_time or arrived_at,
        "value": json.dumps(fields).encode(),
    }


def item(video, views=None, likes=None, comments=None, title=None):
    """Build a chart item."""
    counts = {"viewCount": views, "likeCount": likes, "commentCount": comments}
    statistics = {
        name: None if count is None else str(count) for name, count in counts.items()
    }
    return {"id": video, "snippet": {"title": title}, "statistics": statistics}


def make_poll(poll_id, items, **fields):
    defaults = {
        "extractor_id": 1,
        "region_code": "US",
        "http_status": 200,
        "items": items,
    }
    return {
        "poll_id": poll_id,
        "fetched_at": timestamp_at(minutes=poll_id),
        **defaults,
        **fields,
    }


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder, **tables):
    """Write each input table as three Parquet files. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        path = Path(folder) / f"{table_name}.parquet"
        path.mkdir(parents=True)
        for part in range(3):
            rows = tables.get(table_name, [])[part::3]
            pq.write_table(make_arrow_table(table_name, rows), path / f"{part}.parquet")
    return str(folder)


def run_duckdb(data_dir, sql):
    """Run SQL in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def expected_by_spec(data_dir, spec_name):
    return run_duckdb(data_dir, spec_sql(spec_name))


def chartpulse(*args):
    """Run the CLI in-process."""
    main([str(arg) for arg in args])


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def _sorted_rows(table):
    def sort_key(value):
        return value is not None, (
            float(f"{value:.7g}") if isinstance(value, float) else value
        )

    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def collect_sorted_rows(df, *columns):
    """Collect the DataFrame's rows as sorted tuples, with timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-8, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
