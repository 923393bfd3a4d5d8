"""Test catalog tables, workspace directories and the database table for atomicity and idempotency."""

from datetime import timedelta
from pathlib import Path
from unittest.mock import create_autospec

import pytest
from pyspark.sql.functions import col, lit
from chartpulse.schemas import TIMESTAMP, LONG, nullable_struct
from chartpulse.session import session_settings
from chartpulse.sources import catalog as catalogs
from chartpulse.sources import database, workspace
from chartpulse.sources.catalog import Catalog, MissingTable, PublishConflict
from chartpulse.sources.database import (
    DatabaseTable,
    configured_database,
    default_database,
)
from chartpulse.sources.keyed_tables import InsertOnceTable, MergeOnReadTable
from tests.support import (
    START,
    timestamp_at,
    make_df,
    collect_sorted_rows,
    make_snapshot,
)


def list_files(directory):
    return {path for path in Path(directory).rglob("*") if path.is_file()}


def test_publish_is_atomic(spark, catalog):
    catalog.replace_all({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(ZeroDivisionError), catalog.publish() as txn:
        txn.append("a", spark.range(5, 6))
        assert collect_sorted_rows(txn.read("a")) == [(0,), (5,)]
        assert collect_sorted_rows(catalog.read("a")) == [(0,)]
        raise ZeroDivisionError
    with catalog.publish() as txn:
        txn.append("b", spark.range(7, 8))
    assert collect_sorted_rows(catalog.read("a")) == [(0,)]
    assert collect_sorted_rows(catalog.read("b")) == [(0,), (7,)]


def test_release_provides_snapshot_isolation(spark, catalog):
    catalog.replace("a", spark.range(1))
    release = catalog.current()
    catalog.replace("a", spark.range(1, 2))
    assert (
        collect_sorted_rows(release.read("a")),
        collect_sorted_rows(catalog.read("a")),
    ) == ([(0,)], [(1,)])


def test_concurrent_publish_rejects_later_commit(spark, catalog):
    with pytest.raises(PublishConflict), catalog.publish() as txn:
        txn.replace("slow", spark.range(1))
        Catalog(spark, catalog.folder.path).replace("quick", spark.range(1))
    assert collect_sorted_rows(catalog.read("quick")) == [(0,)]
    with pytest.raises(MissingTable):
        catalog.read("slow")


def test_catalog_removes_only_its_own_replaced_files(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "given"))
    Catalog(spark, str(tmp_path / "tables")).replace("earlier", spark.range(1))
    preexisting_files = list_files(tmp_path)

    catalog = Catalog(spark, str(tmp_path / "tables"), grace_seconds=0)
    with catalog.publish() as txn:
        txn.create("copy", nullable_struct(id=LONG), base=str(tmp_path / "given"))
    for start in range(3):
        catalog.replace_all(
            {name: spark.range(start, 3) for name in ("copy", "earlier")}
        )
    assert preexisting_files <= list_files(tmp_path)
    assert len(list((tmp_path / "tables" / "copy").iterdir())) == 1
    assert (
        collect_sorted_rows(catalog.read("copy"))
        == collect_sorted_rows(catalog.read("earlier"))
        == [(2,)]
    )


def test_only_replaced_directories_are_reported_as_orphaned(spark, tmp_path):
    def make_parity_df(*range_args):
        return spark.range(*range_args).withColumn("parity", col("id") % 2)

    Catalog(spark, str(tmp_path)).replace("a", make_parity_df(2), "parity")
    [replaced_dir] = (tmp_path / "a").iterdir()
    catalog = Catalog(spark, str(tmp_path))
    catalog.replace("a", make_parity_df(4), "parity")
    [partly_replaced_dir] = set((tmp_path / "a").iterdir()) - {replaced_dir}
    with catalog.publish() as txn:
        txn.replace_divisions("a", make_parity_df(5, 6))
    (tmp_path / "a" / "notes.txt").touch()
    assert set(catalog.unlisted_folders()) == {
        str(replaced_dir),
        f"{partly_replaced_dir}/parity=1",
    }


def test_upserts_keep_latest_row_across_compactions(spark, catalog, monkeypatch):
    monkeypatch.setattr(catalogs, "MAX_PARTS", 2)
    table = MergeOnReadTable(catalog, "scores", ["id"])
    table.create(nullable_struct(id=LONG, score=LONG))
    for step in range(6):
        table.upsert(
            spark.range(step, step + 2).withColumn("score", lit(-step).cast(LONG))
        )
    assert collect_sorted_rows(table.read()) == [
        (key, -min(key, 5)) for key in range(7)
    ]
    assert len(catalog.current().tables["scores"].parts) <= 3


@pytest.mark.parametrize("clock", [None, "seen"])
def test_key_is_inserted_once_regardless_of_arrival_order(
    spark, catalog, monkeypatch, clock
):
    monkeypatch.setattr(catalogs, "MAX_PARTS", 2)
    schema = nullable_struct(id=LONG, seen=TIMESTAMP, batch=LONG)
    table = InsertOnceTable(catalog, "seen", ["id"], clock, serial="number")
    table.create(schema)
    for batch_id, keys in enumerate([[1, 2], [2], [], [30, 2, 0], [31], [1, 3, 31]]):
        rows = [(key, START + timedelta(hours=key), batch_id) for key in keys]
        table.insert(spark.createDataFrame(rows, schema))
    first_batches = [(0, 3), (1, 0), (2, 0), (3, 5), (30, 3), (31, 4)]
    assert collect_sorted_rows(table.read(), "id", "batch") == first_batches
    surrogate_keys, batch_ids = zip(
        *collect_sorted_rows(table.read(), "number", "batch")
    )
    assert len(set(surrogate_keys)) == 6 and list(batch_ids) == sorted(batch_ids)


@pytest.mark.parametrize(
    "base_keys, keys, added, reads_base",
    [
        ([None, None], [1, 1, 2], [1, 2], False),
        ([None, None], [], [], False),
        ([None, None], [None, 1], [1], True),
        ([None, 1], [1, 2], [2], True),
        ([], [None, None, 1], [None, 1], True),
    ],
)
def test_insert_reads_base_files_only_if_keys_may_overlap(
    spark, catalog, tmp_path, monkeypatch, base_keys, keys, added, reads_base
):
    schema = nullable_struct(id=LONG, seen=TIMESTAMP)
    base_path = str(tmp_path / "base")
    spark.createDataFrame([(key, START) for key in base_keys], schema).write.parquet(
        base_path
    )
    table = InsertOnceTable(catalog, "seen", ["id"], "seen", serial="number")
    table.create(schema, base_path)
    original = catalogs.Release._read_base
    read_base_spy = create_autospec(original, side_effect=original)
    monkeypatch.setattr(catalogs.Release, "_read_base", read_base_spy)
    for _ in range(2):
        table.insert(spark.createDataFrame([(key, START) for key in keys], schema))
    assert read_base_spy.called == reads_base
    assert collect_sorted_rows(table.read().where("number IS NOT NULL"), "id") == [
        (key,) for key in added
    ]


def test_intermediate_tables_are_written_to_shared_directory(
    spark, tmp_path, monkeypatch
):
    # The real Spark config cannot be changed in a running session, so use a substitute key.
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.stand.in")
    with session_settings(spark, {"spark.stand.in": str(tmp_path)}):
        materialized_df = workspace.materialize(spark.range(3))
        materialized_files = list_files(tmp_path)
        with workspace.scratch(spark) as write_scratch:
            assert write_scratch(materialized_df).count() == 3
            assert list_files(tmp_path) > materialized_files
    assert list_files(tmp_path) == materialized_files != set()


def test_cluster_does_not_fall_back_to_temp_directory_or_embedded_database(
    spark, monkeypatch
):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.never.set")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.never.set"):
        workspace.materialize(spark.range(1))
    with pytest.raises(RuntimeError, match="database.url"):
        default_database(spark)


def test_database_settings_are_read_from_session_config(spark):
    # The URL and password are dummy values.
    settings = {"url": "jdbc:postgresql://db.example/history", "password": "made-up"}
    prefixed_settings = {
        database.SETTINGS_PREFIX + name: value for name, value in settings.items()
    }
    with session_settings(spark, prefixed_settings):
        db_config = configured_database(spark)
    assert (db_config.url, db_config.options) == (
        settings["url"],
        {"password": "made-up"},
    )
    assert "made-up" not in repr(db_config)
    assert configured_database(spark) is None


def test_database_append_preserves_values_and_is_idempotent(cluster_like):
    titles = [None, "", "trailing ", "😀\n'\"\\", "x" * 40_000]
    rows = [
        make_snapshot(n, title=title, event_time=timestamp_at(microseconds=n))
        | {"snapshot_id": 2**40 + n}
        for n, title in enumerate(titles)
    ]
    history_df = make_df(cluster_like, "historical_events", rows)
    table = DatabaseTable(
        cluster_like, default_database(cluster_like), "history", "snapshot_id"
    )
    for batch in (rows[1:3], rows[1:3], [], rows):
        table.create(like=history_df)
        table.append(make_df(cluster_like, "historical_events", batch))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(history_df)
