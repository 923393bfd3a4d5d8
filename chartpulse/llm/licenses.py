"""License detection by n-gram matching and diagonal voting, using only DataFrame operations.

Every word n-gram in a text is hashed and joined to the template n-grams. A match at word i of the
text and word j of a template votes for the diagonal i - j, so an exact copy of the template puts
all its votes on one diagonal. Each inserted or deleted word shifts later matches to a neighbouring
diagonal, so nearby diagonals are merged into one span. Each span is then verified against its
actual words, which must meet the template's minimum coverage, in order.

The texts are read once and never shuffled; only the matches are shuffled, partitioned by document.
"""

import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from chartpulse.llm.corpus import select_texts
from chartpulse.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from chartpulse.sources.workspace import materialize

# A word is a sequence of any characters except ASCII punctuation, whitespace and control characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
MAX_DRIFT = 4
# Limit the number of template n-grams because they are broadcast.
MAX_TEMPLATE_NGRAMS = 1_000_000

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TEMPLATE_COLUMNS = ["template", "label", "length", "min_coverage"]
_SPANS_SCHEMA = (
    "array<struct<start:bigint,end:bigint,template:int,label:string,coverage:double>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Find all spans in each text that match a license template.

    Returns one row per input row, including duplicates and null ids: `doc_id`, `n_words` and
    `spans`. A span has `start` and `end` (zero-based word offsets, end exclusive), `template` (its
    index), `label` and `coverage` (the fraction of the template's words matched). Spans are sorted
    and may overlap. Matching is case-insensitive for A-Z only. A null or empty text has no words
    and no spans, and empty input returns an empty result. A single edit may insert or delete up to
    `max_drift` words.
    """
    template_ngrams = _build_template_ngrams(
        documents.sparkSession, templates, ngram_size
    )
    matches = materialize(
        _find_ngram_matches(select_texts(documents), template_ngrams, ngram_size)
    )
    diagonals = _count_diagonal_votes(matches.where("template IS NOT NULL"), ngram_size)
    spans = _verify_spans(_merge_nearby_diagonals(diagonals, max_drift), ngram_size)
    span = struct("start", "end", "template", "label", "coverage")
    spans_by_row = spans.groupBy("row").agg(
        sort_array(collect_list(span)).cast(_SPANS_SCHEMA).alias("spans")
    )
    all_rows = (
        matches.where("position = 0").select("row", "doc_id", "n_words").distinct()
    )
    return all_rows.join(spans_by_row, "row", "left").select(
        "doc_id",
        "n_words",
        coalesce("spans", array().cast(_SPANS_SCHEMA)).alias("spans"),
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Return one row per template n-gram, with its word `offset` in the template."""
    rows = []
    for template_index, template in enumerate(templates):
        words = re.findall(WORD_PATTERN, template.text.translate(_LOWER_CASE))
        if len(words) < ngram_size:
            raise ValueError(
                f"the template {template.text!r} has fewer than {ngram_size} words"
            )
        metadata = dict(
            zip(
                _TEMPLATE_COLUMNS,
                (template_index, template.label, len(words), template.min_coverage),
            )
        )
        for offset in range(len(words) - ngram_size + 1):
            rows.append(
                {
                    **metadata,
                    "offset": offset,
                    "wanted": words[offset : offset + ngram_size],
                }
            )
    if not 0 < len(rows) <= MAX_TEMPLATE_NGRAMS:
        raise ValueError(
            f"the templates must have from 1 to {MAX_TEMPLATE_NGRAMS} runs of words"
        )
    ngram_hash = xxhash64(*[col("wanted")[index] for index in range(ngram_size)])
    return spark.createDataFrame(pa.Table.from_pylist(rows)).withColumn(
        "gram_hash", ngram_hash
    )


def _find_ngram_matches(
    documents: DataFrame, template_ngrams: DataFrame, ngram_size: int
) -> DataFrame:
    """Return the n-grams whose hash matches a template n-gram, plus position 0 of every document."""
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized = documents.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0).alias("words"),
    )
    positions = sequence(lit(0), greatest(size("words") - ngram_size, lit(0)))
    ngram = [get("words", col("position") + index) for index in range(ngram_size)]
    return (
        tokenized.withColumn("position", explode(positions))
        .join(broadcast(template_ngrams), xxhash64(*ngram) == col("gram_hash"), "left")
        .where("template IS NOT NULL OR position = 0")
        .withColumns({"n_words": size("words").cast("bigint"), "seen": array(*ngram)})
        .drop("words", "gram_hash")
    )


def _count_diagonal_votes(matches: DataFrame, ngram_size: int) -> DataFrame:
    """Collect the votes per diagonal. A diagonal is `complete` if every template n-gram matched."""
    vote = struct("position", "offset", (col("seen") == col("wanted")).alias("genuine"))
    return (
        matches.repartition("row")
        .groupBy(
            "row",
            *_TEMPLATE_COLUMNS,
            (col("position") - col("offset")).alias("diagonal"),
        )
        .agg(collect_list(vote).alias("votes"))
        .withColumn("complete", size("votes") == col("length") - ngram_size + 1)
        .where("complete OR min_coverage < 1")
    )


def _merge_nearby_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge the votes of nearby diagonals into spans. A complete diagonal forms its own span."""
    window = Window.partitionBy("row", "template", "complete").orderBy("diagonal")
    drift = col("diagonal") - lag("diagonal").over(window)
    is_span_start = col("complete") | coalesce(drift > max_drift, lit(True))
    return (
        diagonals.withColumn("opens_span", is_span_start.cast("int"))
        .withColumn("span", F.sum("opens_span").over(window))
        .groupBy("row", *_TEMPLATE_COLUMNS, "complete", "span")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )


def _verify_spans(spans: DataFrame, ngram_size: int) -> DataFrame:
    """Keep the spans that meet the template's minimum coverage, not counting hash collisions."""

    def build_state(
        start: Column, end: Column, template_end: Column, covered: Column
    ) -> Column:
        fields = {
            "start": start,
            "end": end,
            "reached": template_end,
            "covered": covered,
        }
        return struct(
            *[value.cast("bigint").alias(name) for name, value in fields.items()]
        )

    def extend_alignment(acc: Column, vote: Column) -> Column:
        """Add the number of words that a vote newly covers in both the text and the template."""
        end = vote["position"] + ngram_size
        template_end = vote["offset"] + ngram_size
        gain = least(end - acc["end"], template_end - acc["reached"], lit(ngram_size))
        start = coalesce(acc["start"], vote["position"])
        next_state = build_state(start, end, template_end, acc["covered"] + gain)
        return when(vote["genuine"] & (gain > 0), next_state).otherwise(acc)

    alignment = aggregate(
        "votes", build_state(lit(None), lit(0), lit(0), lit(0)), extend_alignment
    )
    return (
        spans.select("row", *_TEMPLATE_COLUMNS, inline(array(alignment)))
        .withColumn("coverage", col("covered") / col("length"))
        .where("covered > 0 AND coverage >= min_coverage")
    )
