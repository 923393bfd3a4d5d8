"""Small test corpora and helpers. All texts, names, addresses and numbers are synthetic."""

import random
from collections import Counter

import duckdb
import pyarrow as pa

# Column names the operators use internally, added to every test table to catch name collisions.
CONFLICTING_COLUMNS = (
    "key row document spans score label words position node digest ids length task part start "
    "family fold term kept _salt _key _range _word col"
).split()

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wä zé".split()
_EDGE_CASE_TEXT = "\ufeffİstanbul \u212a ΟΔΟΣ e\u0301 漢字😀\u00a0 \u3000 x\x00\x1c y \x85 it's <|endoftext|>"


def generate_prose(seed, num_words, words_per_line=12):
    """Generate deterministic text from random syllables, with one sentence per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    lines = [
        words[start : start + words_per_line]
        for start in range(0, num_words, words_per_line)
    ]
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def edge_case_documents():
    """Return rows covering nulls, empty and very long texts, ties, and duplicate rows and IDs."""
    return [
        (-7, None),
        (-6, ""),
        (-5, " \t\r\n\x0b\x0c"),
        (-4, "one"),
        (-4, "one"),
        (-3, "Two  WORDS\n"),
        (-3, generate_prose("the same id", 30)),
        (None, generate_prose("no id", 30)),
        (None, None),
        (-2, _EDGE_CASE_TEXT),
        (-1, "a" * 30_000 + " " + "\n" * 3_000 + "é" * 700),
        (2**40, generate_prose("long", 25_000)),
    ]


def make_documents_df(spark, rows, partitions=3):
    ids, texts = zip(*rows) if rows else ((), ())
    extra = {
        name: pa.array([name] * len(rows), pa.string())
        for name in [*CONFLICTING_COLUMNS, "a.b"]
    }
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **extra,
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def count_by_columns(df, *columns):
    """Return a Counter of the value tuples in the given columns."""
    table = df.select(*columns).toArrow()
    return Counter(zip(*[column.to_pylist() for column in table.columns]))


def connected_components(num_nodes, edges):
    """Return each node's connected component as a set. Nodes are numbered from 0."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def run_duckdb_query(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table()
