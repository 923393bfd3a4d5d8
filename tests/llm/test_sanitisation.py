"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
from collections import Counter
from math import log

import pytest

from chartpulse.llm.sanitisation import SanitisationPolicy, find_disclosures, sanitise
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    generate_prose,
    count_by_columns,
)


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    reversed_digits = digits(value)[::-1]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in (re.finditer(pattern, text) if re.search("[0-9@]", text) else [])
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def reference_sanitise(texts, strictness=SanitisationPolicy().strictness):
    """Map each text to its sanitised form. Assumes canonical, non-overlapping identifiers."""
    word_pattern = r"(?<![\[\w])[^\W\d_]+"
    entities = {}
    terms = {}
    masked = {}
    for text in set(texts):
        spans, masked[text] = reference_pii_spans(text), text
        for kind, start, end in reversed(spans):
            masked[text] = f"{masked[text][:start]}[{kind.upper()}]{masked[text][end:]}"
        entities[text] = {(kind, text[start:end]) for kind, start, end in spans}
        words = {word.lower() for word in re.findall(word_pattern, masked[text])}
        terms[text] = words | {f"{word[:3]}*" for word in words}

    def discloses_entity(term, entity):
        with_term = {text for text in terms if term in terms[text]}
        with_entity = {text for text in terms if entity in entities[text]}
        with_kind = {text for text in terms if entity[0] in dict(entities[text])}
        p_term_given_kind = len(with_kind & with_term) / len(with_kind)
        p_entity = (len(with_entity) + 1) / (len(terms) + 1)
        posterior = (len(with_entity & with_term) + p_term_given_kind) / (
            len(with_term) + p_term_given_kind
        )
        return log(posterior / p_entity) >= -log(p_entity) / strictness - 1e-9

    def sanitise_text(text):
        def replace_term(match):
            for candidate in (match[0], f"{match[0][:3].lower()}*"):
                if not any(
                    discloses_entity(candidate.lower(), entity)
                    for entity in entities[text]
                ):
                    return candidate
            return "[REMOVED]"

        return re.sub(word_pattern, replace_term, masked[text])

    return {text: sanitise_text(text) for text in masked}


def test_pii_spans_match_reference_patterns(spark):
    fragments = [
        *"..--  @@+()a😀\n",
        "1",
        "25",
        "256",
        "007",
        "x@y.z",
        "10.0.0.1",
        "4111111111111111",
    ]
    fragments += ["+1 (555) 555-0100", "4111 1111-1111 1111"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [
        "a@b.c+d@e.f",
        "1.2.3.4.5.6.7.8",
        "7" * 4_000,
        "1 " * 9_000,
        "a@b" + ".c" * 9_000,
    ]
    texts += [
        " é ".join(f"u{n}@mail.example" for n in range(count))
        for count in (63, 64, 65, 700)
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    result_df = find_disclosures(make_documents_df(spark, rows))
    pii_spans_expr = (
        "filter(spans, span -> span.kind NOT IN ('generalised', 'removed')) AS spans"
    )
    actual = Counter(
        (row.doc_id, tuple((span.kind, span.start, span.end) for span in row.spans))
        for row in result_df.selectExpr("document.doc_id", pii_spans_expr).collect()
    )
    assert actual == Counter(
        (doc_id, reference_pii_spans(text or "")) for doc_id, text in rows
    )


def test_disclosing_terms_are_generalised_or_removed(cluster_like):
    # "Harpsichord" only occurs with the address but has a common stem; the stem "zyx" is also rare.
    disclosing_template = "😀 Harpsichord by Ann@mail.example, the zyxel of Quill {}"
    overlapping_pii = (
        "\ufeffsee 10.0.0.1@host.example or\ufeff 10.0.0.2\ufeff and +1 555 555 0100"
    )
    suffixes = ["once", "twice", "thrice"]
    rows = [(n, disclosing_template.format(word)) for n, word in enumerate(suffixes)]
    unchanged_rows = [
        (10 + n, "The harbour of the mail by an example") for n in range(30)
    ]
    unchanged_rows += edge_case_documents()
    documents_df = make_documents_df(
        cluster_like, [*rows, (3, overlapping_pii), *unchanged_rows]
    )
    documents_df = documents_df.withColumn("size", documents_df.doc_id * 0)

    result_df = sanitise(
        documents_df,
        SanitisationPolicy(protected_words=["quill"]),
        length_column="size",
    )
    # The suffixes, "see", "or" and "and" also occur in no other document in this corpus.
    sanitised = [
        *["😀 har* by [EMAIL], the [REMOVED] of [PROTECTED] [REMOVED]"] * len(suffixes),
        "\ufeff[REMOVED] [EMAIL] [REMOVED]\ufeff [IP]\ufeff [REMOVED] [PHONE]",
    ]
    expected = [(n, text, len(text)) for n, text in enumerate(sanitised)]
    expected += [(doc_id, text, doc_id and 0) for doc_id, text in unchanged_rows]
    assert result_df.dtypes == documents_df.dtypes
    assert count_by_columns(result_df, "doc_id", "text", "size") == Counter(expected)


def test_stricter_policy_removes_partially_disclosing_terms(spark):
    # The address has smoothed probability 2/5 (1.32 bits). "lute" discloses 0.74 bits, "oboe" 0.32.
    texts = ["10.1.1.1 lute oboe"] * 3 + ["lute oboe"] * 9 + ["oboe"] + ["drum"] * 35
    result_df = sanitise(
        make_documents_df(spark, [*enumerate(texts)]), SanitisationPolicy(strictness=2)
    )
    assert count_by_columns(result_df, "text") == Counter(
        zip(["[IP] [REMOVED] oboe"] * 3 + texts[3:])
    )


@pytest.mark.parametrize("copies", [1, 4])
def test_rare_identifiers_are_protected_regardless_of_duplicates(spark, copies):
    expected_by_text = {
        "ask Zwirble at zw@mail.example": "ask [REMOVED] at [EMAIL]",
        "Zwirble is at zw@mail.example": "[REMOVED] is at [EMAIL]",
        "ask Harkwell at hk@mail.example": "ask har* at [EMAIL]",
        "Quonset is at +1 555 555 0100": "[REMOVED] is at [PHONE]",
        "ask Xu at 10.0.0.7": "ask [REMOVED] at [IP]",
        "ask at desk@mail.example": "ask at [EMAIL]",
    }
    expected_by_text |= {
        text: text for text in (f"ask who is at harbour {n}" for n in range(9))
    }
    result_df = sanitise(
        make_documents_df(spark, [*enumerate([*expected_by_text] * copies)])
    )
    assert count_by_columns(result_df, "text") == Counter(
        zip([*expected_by_text.values()] * copies)
    )


def test_term_correlated_with_pii_kind_has_higher_disclosure(spark):
    # Each address carries 3 bits. Both words occur in 4 texts, but "lute" co-occurs with all 4
    # addresses and discloses 1.68 bits, while "oboe" co-occurs with one and discloses 1.23.
    pii_texts = ["10.1.1.1 lute oboe", *[f"10.1.1.{n} lute" for n in (2, 3, 4)]]
    clean_texts = [f"oboe {n}" for n in range(3)] + [f"drum {n}" for n in range(8)]
    result_df = sanitise(
        make_documents_df(spark, [*enumerate(pii_texts + clean_texts)]),
        SanitisationPolicy(strictness=2),
    )
    sanitised = ["[IP] [REMOVED] oboe", *["[IP] [REMOVED]"] * 3]
    assert count_by_columns(result_df, "text") == Counter(zip(sanitised + clean_texts))


@pytest.mark.parametrize("strictness", [1, 2])
def test_sanitise_matches_reference_implementation(cluster_like, strictness):
    rng = random.Random(5)
    identifiers = [
        template.format(n)
        for template in ("u{}@mail.example", "10.0.0.{}")
        for n in range(25)
    ]
    texts = [
        " ".join([generate_prose(n, 20), *rng.sample(identifiers, n % 3)])
        for n in range(90)
    ]
    texts += [*rng.choices(texts, k=40), *[texts[1]] * 450]
    result_df = sanitise(
        make_documents_df(cluster_like, [*enumerate(texts)]),
        SanitisationPolicy(strictness),
    )
    expected_by_text = reference_sanitise(texts, strictness)
    assert count_by_columns(result_df, "doc_id", "text") == Counter(
        enumerate(map(expected_by_text.get, texts))
    )
