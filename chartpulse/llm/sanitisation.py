"""Information-theoretic sanitisation (Sánchez and Batet, JASIST 2016) using DataFrame operations.

Masking an identifier isn't enough if it can be inferred from its context. The protected entities
are the identifiers in the corpus plus any words supplied by the caller. With probabilities p
estimated over distinct texts, an entity c has information content IC(c) = -log p(c), of which a
term t reveals the pointwise mutual information PMI(c; t) = log p(c, t) / (p(c) p(t)). In documents
that mention c, every term with PMI(c; t) >= IC(c) / strictness is generalised to its stem, or
removed if the stem also reaches the threshold.

Most identifiers occur in only one or two texts, so estimates are smoothed towards the entity type:
each entity gets one pseudo-document that contains each term at the rate observed for that type.
The pseudo-document also counts towards the term's frequency, so a term that never occurs without
the entity fully reveals it.

All documents are counted, but only those that mention an entity or may be duplicates are shuffled.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_prepend,
    array_union,
    bit_xor,
    broadcast,
    coalesce,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    repeat,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
)

from chartpulse.functions.once import evaluate_once
from chartpulse.llm.corpus import select_texts, text_or_empty
from chartpulse.llm.identifiers import (
    IDENTIFIER_TYPES,
    IdentifierType,
    find_identifier_spans,
    empty_spans,
    span,
    find_spans_of_type,
)
from chartpulse.llm.spans import bind, find_match_spans, replace_spans
from chartpulse.operators.joins import bloom_semi_join, salted_join, bloom_anti_join
from chartpulse.sources.workspace import (
    Store,
    materialize,
    scratch,
    short_lived_shuffles,
)

LETTER_PATTERN = r"[\p{L}\p{M}]"
TERM_PATTERN = f"{LETTER_PATTERN}+"
STEM_LENGTH = 3
REDACTION_PLACEHOLDER = "[REMOVED]"

_EPSILON = 1e-9


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings for the entities to protect and the disclosure threshold.

    With `strictness` 1, only terms that never occur without an entity are flagged; with 2, terms
    that carry at least half of its information content are. A word that occurs in only one text
    uniquely identifies it, and so reveals its entities at any strictness; this is common in small
    corpora. `protected_words` lists entities besides the identifiers, matched case-insensitively.
    """

    strictness: float = 1.05
    protected_words: Sequence[str] = ()

    def __post_init__(self):
        if self.strictness < 1:
            raise ValueError("strictness must be at least 1")
        if not all(self.protected_words):
            raise ValueError("a protected word can't be empty")


def find_disclosures(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Find the protected entities in each text and the terms that reveal them.

    Returns one row per input row, with `document` (a struct of all input columns) and `spans`,
    sorted by start. Each span has `start` and `end` in code points, `kind` (an identifier type,
    `protected`, `generalised` or `removed`), `value` and `replacement`.

    Texts without entities, including null and empty texts, have no spans. Duplicate texts count
    once in the statistics and get the same spans. An entity that occurs in every document has zero
    information content, so no term reveals it. Empty input produces an empty result.
    """
    nested_docs = documents.select(
        struct("*").alias("document"), text_or_empty().alias("text")
    )
    entity_spans = evaluate_once(_find_entity_spans(F.col("text"), policy))
    scanned_docs = nested_docs.select("document", entity_spans.alias("spans"))
    digest = unhex(sha2(F.col("document.text").cast("string"), 256))
    with short_lived_shuffles(documents.sparkSession), scratch(
        documents.sparkSession
    ) as store:
        entity_docs = scanned_docs.where(size("spans") > 0).withColumn("digest", digest)
        entity_docs = materialize(
            entity_docs.withColumn("row", monotonically_increasing_id())
        )
        revealing_spans = materialize(
            _find_revealing_spans(documents, entity_docs, policy, store)
        )
    all_spans = sort_array(concat("spans", coalesce("revealing", empty_spans())))
    joined = salted_join(entity_docs, revealing_spans, ["digest"], spread_by="row")
    annotated_docs = joined.select("document", all_spans.alias("spans"))
    return annotated_docs.unionByName(scanned_docs.where(size("spans") == 0))


def sanitise(
    documents: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    length_column: str | None = None,
) -> DataFrame:
    """Replace every span found by `find_disclosures`, preserving the input schema.

    Rows without spans, including those with null text, are unchanged. In all other rows,
    `length_column` (if given) is set to the length of the sanitised text.
    """
    document = F.col("document")
    spans = F.col("spans")

    def with_text(text: Column) -> Column:
        updated_doc = document.withField("text", text)
        if not length_column:
            return updated_doc
        length = F.length(text).cast(documents.schema[length_column].dataType)
        return updated_doc.withField(length_column, length)

    sanitised_doc = bind(replace_spans(document["text"], spans), with_text)
    result = when(size(spans) > 0, sanitised_doc).otherwise(document)
    return (
        find_disclosures(documents, policy)
        .select(evaluate_once(result))
        .select("col.*")
    )


def _find_entity_spans(text: Column, policy: SanitisationPolicy) -> Column:
    if not policy.protected_words:
        return find_identifier_spans(text)
    alternation = "|".join(
        map(re.escape, sorted(policy.protected_words, key=len, reverse=True))
    )
    pattern = f"(?iu)(?<!{LETTER_PATTERN})(?:{alternation})(?!{LETTER_PATTERN})"
    protected_type = IdentifierType(
        "protected", pattern, lower, lambda col: col.rlike(pattern)
    )
    return sort_array(
        concat(
            find_identifier_spans(text),
            find_spans_of_type(text, protected_type, len(IDENTIFIER_TYPES)),
        )
    )


def _mask_entities(text: Column, spans: Column) -> Column:
    """Mask entities with spaces, preserving offsets, since they are always redacted anyway."""

    def build_masks(ends: Column) -> Column:
        def build_mask(entity_span: Column, index: Column) -> Column:
            start = greatest(entity_span["start"], ends[index])
            end = ends[index + 1]
            spaces = repeat(lit(" "), end - start)
            return struct(
                start.alias("start"), end.alias("end"), spaces.alias("replacement")
            )

        return transform(spans, build_mask)

    disjoint_masks = bind(array_prepend(sort_array(spans["end"]), 0), build_masks)
    return bind(disjoint_masks, lambda masks: replace_spans(text, masks))


def _stem(term: Column) -> Column:
    return concat(substring(term, 1, STEM_LENGTH), lit("*"))


def _extract_terms(text: Column) -> Column:
    """Return the distinct lowercased words of a text and their stems."""
    words = array_distinct(regexp_extract_all(text, lit(TERM_PATTERN), 0))
    lowercase_words = transform(words, lambda word: lower(word))
    return bind(
        lowercase_words, lambda terms: array_union(terms, transform(terms, _stem))
    )


def _extract_mentions(entity_docs: DataFrame, store: Store) -> DataFrame:
    """Return (row, kind, entity, with_entity) mentions for the first row of each distinct text.

    Entities of the same type that occur in exactly the same texts have identical statistics, so
    only one representative is kept. Otherwise, a list of addresses would produce the cross product
    of its addresses and its words.
    """

    def to_entity(entity_span: Column) -> Column:
        entity = concat_ws(":", entity_span["kind"], entity_span["value"])
        return struct(entity_span["kind"].alias("kind"), entity.alias("entity"))

    first_rows = entity_docs.groupBy("digest").agg(F.min("row").alias("row"))
    entities = entity_docs.select(
        "row", inline(array_distinct(transform("spans", to_entity)))
    )
    mentions = store(entities.join(first_rows, "row", "left_semi"))
    representatives = (
        mentions.groupBy("kind", "entity")
        .agg(
            count("*").alias("with_entity"), bit_xor(xxhash64("row")).alias("rows_hash")
        )
        .groupBy("kind", "with_entity", "rows_hash")
        .agg(F.min("entity").alias("entity"))
        .select("entity", "with_entity")
    )
    return salted_join(
        mentions, representatives, ["entity"], spread_by="row", how="inner"
    )


def _deduplicate_texts(documents: DataFrame, store: Store) -> tuple[DataFrame, int]:
    """Return the distinct texts and their count. Texts known to be unique aren't shuffled."""
    hashed = select_texts(documents).select("text", xxhash64("text").alias("text_hash"))
    hash_counts = store(hashed.groupBy("text_hash").count())
    duplicate_hashes = hash_counts.where(F.col("count") > 1)
    unique_texts = bloom_anti_join(hashed, duplicate_hashes, "text_hash")
    return (
        unique_texts.unionByName(
            bloom_semi_join(hashed, duplicate_hashes, "text_hash").distinct()
        ),
        hash_counts.count(),
    )


def _compute_term_rates_by_type(tokenized_docs: DataFrame) -> DataFrame:
    """Return (kind, term, share): the fraction of each entity type's texts containing the term."""
    kinds = tokenized_docs.select(
        "terms", explode(array_distinct("entities.kind")).alias("kind")
    )
    kind_totals = kinds.groupBy("kind").agg(count("*").alias("with_kind"))
    counts = (
        kinds.select("kind", explode("terms").alias("term"))
        .groupBy("kind", "term")
        .count()
    )
    term_rate = (F.col("count") / F.col("with_kind")).alias("share")
    return counts.join(broadcast(kind_totals), "kind").select("kind", "term", term_rate)


def _find_revealing_terms(
    documents: DataFrame,
    cooccurrences: DataFrame,
    term_rates: DataFrame,
    policy: SanitisationPolicy,
    store: Store,
) -> DataFrame:
    """Return the co-occurring (entity, term) pairs whose PMI reaches the disclosure threshold."""
    pair_counts = store(
        cooccurrences.groupBy("kind", "entity", "with_entity", "term").agg(
            count("*").alias("with_both")
        )
    )
    corpus, n_texts = _deduplicate_texts(documents, store)
    corpus_terms = corpus.select(explode(_extract_terms(F.col("text"))).alias("term"))
    doc_frequencies = (
        bloom_semi_join(corpus_terms, term_rates, "term").groupBy("term").count()
    )
    term_stats = term_rates.join(doc_frequencies, "term")
    pair_stats = salted_join(
        pair_counts, term_stats, ["kind", "term"], spread_by="entity", how="inner"
    )
    term_rate = F.col("share")
    information_content = log(lit(n_texts + 1) / (F.col("with_entity") + 1))
    pmi = information_content + log(
        (F.col("with_both") + term_rate) / (F.col("count") + term_rate)
    )
    is_revealing = (information_content > 0) & (
        pmi >= information_content / policy.strictness - _EPSILON
    )
    return pair_stats.where(is_revealing).select("entity", "term")


def _find_revealing_spans(
    documents: DataFrame,
    entity_docs: DataFrame,
    policy: SanitisationPolicy,
    store: Store,
) -> DataFrame:
    """Return (digest, revealing): the spans of terms that reveal an entity in the same text."""
    entities = (
        _extract_mentions(entity_docs, store)
        .groupBy("row")
        .agg(collect_list(struct("kind", "entity", "with_entity")).alias("entities"))
    )
    masked_text = evaluate_once(
        _mask_entities(F.col("document.text"), F.col("spans"))
    ).alias("text")
    masked_docs = entity_docs.join(entities, "row").select(
        "row", "digest", "entities", masked_text
    )
    tokenized_docs = store(
        masked_docs.withColumn("terms", _extract_terms(F.col("text")))
    )
    terms = tokenized_docs.select("row", "entities", explode("terms").alias("term"))
    cooccurrences = terms.select("row", "term", inline("entities"))
    term_rates = store(_compute_term_rates_by_type(tokenized_docs))
    revealing_terms = store(
        _find_revealing_terms(documents, cooccurrences, term_rates, policy, store)
    )
    candidates = bloom_semi_join(cooccurrences, revealing_terms, "term")
    flagged_terms = salted_join(
        candidates,
        revealing_terms,
        ["entity", "term"],
        spread_by="row",
        how="left_semi",
    )

    # A stem maps to itself, so it is grouped with the terms it would replace.
    stem = _stem(substring_index("term", "*", 1)).alias("stem")
    terms_by_stem = flagged_terms.groupBy("row", stem).agg(
        collect_set("term").alias("terms")
    )
    stem_is_safe = ~array_contains("terms", F.col("stem"))
    replacements = terms_by_stem.select(
        "row",
        explode("terms").alias("term"),
        when(stem_is_safe, "generalised").otherwise("removed").alias("kind"),
        when(stem_is_safe, F.col("stem"))
        .otherwise(REDACTION_PLACEHOLDER)
        .alias("replacement"),
    )
    word = explode(find_match_spans(F.col("text"), TERM_PATTERN)).alias("word")
    words = tokenized_docs.select("row", "digest", word)
    words = bloom_semi_join(
        words.withColumn("term", lower("word.value")), revealing_terms, "term"
    )
    term_span = span(
        F.col("word"),
        len(IDENTIFIER_TYPES) + 1,
        F.col("kind"),
        F.col("term"),
        F.col("replacement"),
    )
    words_to_replace = words.join(replacements, ["row", "term"])
    return words_to_replace.groupBy("digest").agg(
        collect_list(term_span).alias("revealing")
    )
