"""Test license scanning against a naive phrase search and on edited license notices."""

import random
import re
from collections import Counter

import pytest

from chartpulse.llm.license_templates import DECLARATIONS, NOTICES, LicenseTemplate
from chartpulse.llm.licenses import scan_licenses
from tests.llm.corpora import make_documents_df, edge_case_documents, generate_prose


def tokenise(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def run_license_scan(spark, rows, templates):
    return scan_licenses(make_documents_df(spark, rows), templates).collect()


def test_finds_every_exact_phrase_match(cluster_like):
    templates = [*DECLARATIONS, LicenseTemplate("echo", "cc cc cc cc")]
    fragments = [
        "under the",
        "MIT",
        "License",
        "apache license",
        "version",
        "2",
        "2.0",
        "cc",
        "CC BY",
    ]
    fragments += ["nc", "cc by nc", "under the mit license", "LİCENSE", "é"]
    rng = random.Random(2)
    texts = [
        rng.choice(" -\n_").join(rng.choices(fragments, k=n % 30)) for n in range(400)
    ]
    rows = [*enumerate([*texts, "cc " * 7]), *edge_case_documents()]

    def find_expected_spans(words):
        phrases = [(tokenise(template.text), template.label) for template in templates]
        return tuple(
            (start, start + len(phrase), label)
            for start in range(len(words))
            for phrase, label in phrases
            if words[start : start + len(phrase)] == phrase
        )

    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            tuple((span.start, span.end, span.label) for span in row.spans),
        )
        for row in run_license_scan(cluster_like, rows, templates)
    )
    assert actual == Counter(
        (n, len(tokenise(text)), find_expected_spans(tokenise(text)))
        for n, text in rows
    )


def test_matches_edited_notice_as_one_span_and_ignores_fragments(spark):
    words = [word.decode() for word in tokenise(NOTICES[0].text)]
    texts = [
        ["intro", *words, *words],
        ["intro", *words[:8], "and", "also", *words[8:17], *words[18:], "outro"],
        [*words[:14], generate_prose(1, 50), *words[14:]],
        words[:12],
        words[::-1],
    ]
    spans_by_id = {
        row.doc_id: [
            (span.start, span.end, span.label, span.coverage) for span in row.spans
        ]
        for row in run_license_scan(spark, [*enumerate(map(" ".join, texts))], NOTICES)
    }
    size = len(words)
    assert spans_by_id[0] == [
        (1, 1 + size, "mit", 1.0),
        (1 + size, 1 + 2 * size, "mit", 1.0),
    ]
    assert spans_by_id[1] == [(1, 2 + size, "mit", (size - 1) / size)]
    assert spans_by_id[2] == spans_by_id[3] == spans_by_id[4] == []


def test_rejects_template_with_too_few_words(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        run_license_scan(spark, [(1, "text")], [LicenseTemplate("mit", "MIT License")])
