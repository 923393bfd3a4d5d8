"""Test filtering documents by an operator's keep/drop decisions."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from chartpulse.llm.corpus import document_key, filter_kept_documents
from chartpulse.operators import joins
from chartpulse.sources.workspace import materialize
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    generate_prose,
    count_by_columns,
)


@pytest.mark.parametrize("word_bits, most_moved", [(20, 3), (1, 400)])
def test_filter_kept_documents_deduplicates_with_limited_shuffle(
    cluster_like, monkeypatch, word_bits, most_moved
):
    monkeypatch.setattr(joins, "FILTER_WORD_BITS", word_bits)
    rows = [
        *edge_case_documents(),
        *[(n, generate_prose(n, 5)) for n in range(400)],
        *[(401, "hot")] * 200,
    ]
    documents_df = materialize(make_documents_df(cluster_like, rows, partitions=1))
    keep_condition = ~(col("doc_id") % 3).eqNullSafe(0)
    filtered_df = filter_kept_documents(
        documents_df, documents_df.select(document_key(), keep_condition.alias("kept"))
    )

    assert filtered_df.dtypes == documents_df.dtypes
    actual = list(
        count_by_columns(filtered_df, "doc_id", "text", spark_partition_id()).elements()
    )
    expected = {row for row in rows if row[0] is None or row[0] % 3}
    assert Counter(row[:2] for row in actual) == Counter(expected)
    assert sum(partition_id > 0 for _, _, partition_id in actual) <= most_moved
