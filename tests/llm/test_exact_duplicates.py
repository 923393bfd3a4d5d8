"""Test exact deduplication against a pure-Python reference implementation."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length, lit

from chartpulse.llm import exact_duplicates as module
from chartpulse.llm.exact_duplicates import (
    DigestCollisionError,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from chartpulse.llm.queries import exact_copies
from chartpulse.llm.statements import EXACT_COPIES_SQL
from tests.llm.corpora import (
    run_duckdb_query,
    make_documents_df,
    edge_case_documents,
    count_by_columns,
)
from tests.support import assert_same_table

ROWS = [
    *edge_case_documents(),
    *[(100 + n, "the hot copy") for n in range(40)],
    (1, "a b"),
    (2, "a\tb"),
    (3, "ab"),
    (4, "a\u00a0b"),
    (5, "x😀"),
    (6, "x 😀"),
    (None, "a\nb"),
]
COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "digest"]


def reference_exact_dedup(rows):
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text or ""))
    for content, members in groups.items():
        members.sort(key=lambda row: (-len(row[1]), row[0] is None, row[0] or 0))
        digest = hashlib.sha256(content.encode()).digest()
        for rank, (doc_id, _) in enumerate(members):
            expected[doc_id, members[0][0], len(members), rank == 0, digest] += 1
    return expected


@pytest.mark.parametrize("partitions, fan_in", [(1, 16), (7, 2)])
def test_tree_aggregation_matches_reference_at_any_depth(
    cluster_like, partitions, fan_in
):
    result_df = find_exact_duplicates(
        make_documents_df(cluster_like, ROWS, partitions), fan_in=fan_in
    )
    assert count_by_columns(result_df, *COLUMNS) == reference_exact_dedup(ROWS)


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    documents_df = make_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert count_by_columns(deduplicated_df, "doc_id") == Counter(
        (row[0],) for row in reference_exact_dedup(ROWS) if row[3]
    )


def test_digest_collision_does_not_merge_distinct_texts(spark, monkeypatch):
    documents_df = make_documents_df(spark, [(1, "a"), (2, "b"), (3, " a")])
    monkeypatch.setattr(module, "_digest", lambda text: lit(b"same"))
    actual = count_by_columns(find_exact_duplicates(documents_df), "doc_id", "keep_id")
    assert sorted(actual) == [(1, 3), (2, 2), (3, 3)]
    monkeypatch.setattr(module, "_witness", length)
    with pytest.raises(DigestCollisionError):
        find_exact_duplicates(documents_df)


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, EXACT_COPIES_SQL)
    assert_same_table(exact_copies(spark, sample_dir).toArrow(), expected)
