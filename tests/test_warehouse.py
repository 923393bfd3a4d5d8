"""Tests for what the warehouse jobs write to the star schema, beyond the rows they return."""

import pytest
from pyspark.sql.functions import col

from chartpulse.plans.warehouse import integrity, load, updates
from chartpulse.plans.warehouse.star import (
    DATE,
    DIMENSIONS,
    FACT_TABLE,
    STAR_TABLES,
    VIDEO,
    init_star,
    read_published_star,
    read_stored_star,
)
from chartpulse.sources.catalog import Catalog
from chartpulse.sources.tables import read_history, read_polls
from tests.support import run_duckdb, make_df, collect_sorted_rows, make_snapshot


def collect_star_tables(star):
    return {name: collect_sorted_rows(star[name]) for name in STAR_TABLES}


@pytest.fixture
def history(spark, awkward_dir):
    return read_history(spark, awkward_dir)


@pytest.fixture
def stored(spark, awkward_dir):
    return read_stored_star(spark, awkward_dir)


@pytest.fixture
def working_copy(catalog, awkward_dir):
    return init_star(catalog, awkward_dir)


def test_initial_load_satisfies_all_constraints(catalog, history):
    load.load_star(init_star(catalog), history)
    star = read_published_star(catalog)
    assert (
        collect_sorted_rows(integrity.find_duplicate_keys(star))
        == collect_sorted_rows(integrity.find_orphan_facts(star))
        == []
    )
    for dimension in DIMENSIONS:
        ids, natural_keys = zip(
            *collect_sorted_rows(
                star[dimension.table], dimension.id_column, dimension.natural_key
            )
        )
        assert len(set(ids)) == len(ids) and None not in natural_keys


def test_load_is_append_only_and_idempotent(working_copy, stored, history):
    load.load_star(working_copy, history)
    before = collect_star_tables(stored)
    after = collect_star_tables(read_published_star(working_copy))
    for name in STAR_TABLES:
        added = set(after[name]) - set(before[name])
        assert len(after[name]) == len(before[name]) + len(added) > len(before[name])
        assert min(row[0] for row in added) > max(row[0] for row in before[name])
        assert len({row[0] for row in after[name]}) == len(after[name])

    quarantined = collect_sorted_rows(working_copy.read(load.DATE_QUARANTINE))
    assert collect_sorted_rows(load.load_star(working_copy, history)) == []
    assert collect_star_tables(read_published_star(working_copy)) == after
    assert collect_sorted_rows(working_copy.read(load.DATE_QUARANTINE)) == quarantined


def test_new_surrogate_keys_do_not_match_orphan_facts(working_copy, stored, history):
    load.load_star(working_copy, history)
    orphans = collect_sorted_rows(
        integrity.find_orphan_facts(read_published_star(working_copy))
    )
    assert orphans == collect_sorted_rows(integrity.find_orphan_facts(stored)) != []


def test_rows_with_invalid_dates_are_quarantined_unchanged(catalog, history):
    load.load_star(init_star(catalog), history)
    invalid = integrity.find_unmatched_rows(history).where("date_problem = 'invalid'")
    expected = history.distinct().join(invalid, "snapshot_id", "left_semi")
    assert (
        collect_sorted_rows(catalog.read(load.DATE_QUARANTINE))
        == collect_sorted_rows(expected)
        != []
    )


def test_video_dimension_uses_first_snapshot_even_if_it_yields_no_fact(spark, catalog):
    rows = [
        make_snapshot(1, title=None, country="MX", upload_date="junk", view_count=1),
        make_snapshot(2, title="second", view_count=2),
        make_snapshot(3, title="third", view_count=3),
    ]
    load.load_star(init_star(catalog), make_df(spark, "historical_events", rows))
    assert collect_sorted_rows(catalog.read(VIDEO.table), "title", "country") == [
        (None, "MX")
    ]
    assert collect_sorted_rows(
        catalog.read(FACT_TABLE), "view_count", "engagement_score"
    ) == [(2, 102)]


def test_strict_load_fails_on_invalid_date_and_writes_nothing(working_copy, history):
    release_number = working_copy.current().number
    with pytest.raises(load.InvalidUploadDate):
        load.load_star(working_copy, history, strict=True)
    with pytest.raises(load.InvalidUploadDate):
        load.load_dimension(working_copy, DATE, history, strict=True)
    assert working_copy.current().number == release_number
    valid = history.where("upload_date IS NULL OR upload_date = '2025-03-21'")
    assert (
        len(
            collect_sorted_rows(
                load.load_dimension(working_copy, DATE, valid, strict=True)
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "job", [load.dim_video_load, load.dim_date_load, load.dim_platform_load]
)
def test_dimension_load_appends_new_rows_and_is_idempotent(
    spark, awkward_dir, stored, tmp_path, job
):
    added = job(spark, awkward_dir, str(tmp_path))
    assert collect_sorted_rows(job(spark, awkward_dir, str(tmp_path))) == []
    release = Catalog(spark, str(tmp_path)).current()
    [name] = release.tables
    assert collect_sorted_rows(release.read(name)) == collect_sorted_rows(
        stored[name].unionByName(added)
    )
    id_column = stored[name].columns[0]
    assert min(collect_sorted_rows(added, id_column)) > max(
        collect_sorted_rows(stored[name], id_column)
    )


def test_merge_upserts_facts_and_is_idempotent(working_copy, stored, history):
    changes = updates.merge_latest_facts(working_copy, history)
    updated = changes.dropna(subset=["stored_id"]).withColumnRenamed(
        "stored_id", "id_fact"
    )
    merged = collect_star_tables(read_published_star(working_copy))
    facts = working_copy.read(FACT_TABLE)

    updated_scores = set(collect_sorted_rows(updated, "id_fact", "engagement_score"))
    assert updated_scores and updated_scores <= set(
        collect_sorted_rows(facts, "id_fact", "engagement_score")
    )
    assert set(
        collect_sorted_rows(stored[FACT_TABLE].join(updated, "id_fact", "anti"))
    ) <= set(merged[FACT_TABLE])
    assert facts.count() == stored[FACT_TABLE].count() + changes.count() - len(
        updated_scores
    )

    updates.merge_latest_facts(working_copy, history)
    assert collect_star_tables(read_published_star(working_copy)) == merged


def test_backfill_updates_only_durations_and_is_idempotent(
    spark, working_copy, stored, awkward_dir
):
    polls = read_polls(spark, awkward_dir)
    other_columns = ["id_video", "youtube_id", "title", "country"]
    first_run = updates.backfill_durations(working_copy, polls)
    videos = working_copy.read(VIDEO.table)
    assert collect_sorted_rows(videos, *other_columns) == collect_sorted_rows(
        stored[VIDEO.table], *other_columns
    )
    assert collect_sorted_rows(videos, "id_video", "duration") == collect_sorted_rows(
        first_run, "id_video", "duration"
    )
    assert (
        collect_sorted_rows(
            updates.backfill_durations(working_copy, polls).where("was_filled")
        )
        == []
    )
    assert collect_sorted_rows(working_copy.read(VIDEO.table)) == collect_sorted_rows(
        videos
    )


def test_star_repair_restores_integrity_and_is_idempotent(
    spark, catalog, stored, awkward_dir
):
    outcomes = integrity.repair_star(stored, catalog)
    star = read_published_star(catalog)
    quarantined = catalog.read(integrity.FACT_QUARANTINE)
    assert (
        collect_sorted_rows(integrity.find_duplicate_keys(star))
        == collect_sorted_rows(integrity.find_orphan_facts(star))
        == []
    )
    is_quarantined = col("outcome").isin("rejected", "duplicate")
    assert collect_sorted_rows(quarantined, "id_fact") == collect_sorted_rows(
        outcomes.where(is_quarantined), "id_fact"
    )
    assert collect_sorted_rows(star[FACT_TABLE], "id_fact") == collect_sorted_rows(
        outcomes.where(~is_quarantined), "id_fact"
    )
    canonical_ids_sql = "SELECT min(id_video) FROM dim_video GROUP BY coalesce(youtube_id, '#' || id_video)"
    expected = sorted(
        (value,) for value in run_duckdb(awkward_dir, canonical_ids_sql)[0].to_pylist()
    )
    assert collect_sorted_rows(star[VIDEO.table], "id_video") == expected
    assert set(
        collect_sorted_rows(integrity.repair_star(star, Catalog(spark)), "outcome")
    ) == {("kept",)}
