"""Test the pipeline end to end, and every report on empty input tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy import frombuffer
from tokenizers import Tokenizer

import corpus_pipeline
from chartpulse.llm import queries
from chartpulse.llm.__main__ import main
from chartpulse.llm.corpus import resolve_tokenizer_path
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    generate_prose,
    count_by_columns,
)
from tests.llm.test_sanitisation import reference_sanitise


@pytest.fixture
def empty_corpus(sample_dir, tmp_path):
    for name in ("documents", "labels", "embeddings"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    # The toxic text and the email address are synthetic.
    clean_docs = {n: generate_prose(n, 90) for n in range(60)}
    toxic_docs = {
        n: f"{generate_prose(n, 90)} You stupid idiot." for n in range(100, 130)
    }
    duplicate_and_pii_docs = {
        200: clean_docs[1].replace(" ", "  "),
        201: clean_docs[2] + " One more.",
        202: f"{generate_prose(202, 50)} Write to ann@mail.example today.",
    }
    rows = [
        *(clean_docs | toxic_docs | duplicate_and_pii_docs).items(),
        *edge_case_documents(),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels = {"doc_id": [*range(50), *range(100, 124)], "toxic": [0] * 50 + [1] * 24}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")])
    sequences_df = spark.read.parquet(str(tmp_path / "sequences"))
    tokens_by_doc = {}
    for doc_id, _, sequence in sorted(
        count_by_columns(sequences_df.where("doc_id >= 0"), "doc_id", "start", "ids")
    ):
        tokens_by_doc[doc_id] = (
            tokens_by_doc.get(doc_id, []) + frombuffer(sequence, "<u4").tolist()
        )
    decode = Tokenizer.from_file(
        resolve_tokenizer_path(queries.PACKING_VOCABULARY)
    ).decode
    expected = clean_docs | {
        200: duplicate_and_pii_docs[200],
        202: duplicate_and_pii_docs[202],
    }
    expected[2**40] = generate_prose("long", 25_000)
    del expected[1]
    retained_texts = [
        *expected.values(),
        *[text for _, text in edge_case_documents() if text],
    ]
    expected[202] = reference_sanitise(retained_texts)[duplicate_and_pii_docs[202]]
    assert expected[202].endswith(" [REMOVED] to [EMAIL] tod*.")
    assert {
        doc_id: decode(token_ids[:-1]) for doc_id, token_ids in tokens_by_doc.items()
    } == expected
    edge_case_counts = count_by_columns(
        sequences_df.where("start = 0 AND (doc_id < 0 OR doc_id IS NULL)"), "doc_id"
    )
    assert edge_case_counts == {
        (-5,): 1,
        (-4,): 1,
        (-3,): 2,
        (-2,): 1,
        (-1,): 1,
        (None,): 1,
    }


def test_pipeline_output_is_empty_for_empty_input(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("report", queries.REPORTS)
def test_report_is_empty_for_empty_input(spark, empty_corpus, report):
    main([report, empty_corpus, f"{empty_corpus}/result"])
    assert spark.read.parquet(f"{empty_corpus}/result").collect() == []
