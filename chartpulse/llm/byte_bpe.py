"""Byte-level BPE implemented as SQL queries that each task runs in an in-process DuckDB.

Encoding is a recursive query over one row per token position. Each iteration joins adjacent tokens
to the merge table and merges the leftmost lowest-ranked pair in every word, until no mergeable
pairs remain. Decoding joins token ids to the vocabulary and concatenates their bytes in order.

Documents are processed per partition, with no shuffle. Each worker encodes a distinct word once.
"""

import base64
import heapq
from functools import lru_cache, partial

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chartpulse.llm import text_arrays as arrays
from chartpulse.llm import tokens
from chartpulse.llm.corpus import select_texts
from chartpulse.llm.tasks import (
    ARROW_BATCH_BYTES,
    Batches,
    prepare_executors,
    small_batches,
)

# The published pre-tokenization regex that GPT-2-style tokenizers use to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ROWS_PER_QUERY = 250_000
# One merge per iteration is quadratic in word length, so longer words use a priority queue.
MAX_RECURSIVE_BYTES = 256

# Each row holds a token covering bytes [pos, stop) and the id of the next token. A merged token's
# id is its rank. Rank, pos and stop are packed into one integer so that min() selects the leftmost
# lowest-ranked pair. The pair's right row becomes the merged token.
BPE_MERGE_SQL = """
WITH RECURSIVE state(word, pos, stop, token, follower, finished) AS (
    SELECT word, pos, pos + 1, token, follower, false FROM byte_positions
    UNION ALL
    SELECT
        s.word,
        CASE WHEN s.pos = best.stop THEN best.pos ELSE s.pos END,
        s.stop,
        CASE WHEN s.pos = best.stop THEN best.rank ELSE s.token END,
        CASE WHEN s.stop = best.pos THEN best.rank ELSE s.follower END,
        best.rank IS NULL
    FROM state AS s
    LEFT JOIN (
        SELECT
            word,
            (choice >> 32)::INTEGER AS rank,
            ((choice >> 16) & 65535)::INTEGER AS pos,
            (choice & 65535)::INTEGER AS stop
        FROM (
            SELECT word, min((rank << 32) + (pos << 16) + stop) AS choice
            FROM state JOIN merges USING (token, follower)
            GROUP BY word
        )
    ) AS best ON s.word = best.word
    WHERE NOT s.finished AND s.pos IS DISTINCT FROM best.pos
)
SELECT word, token FROM state WHERE finished ORDER BY word, pos
"""

CONCATENATE_TOKENS_SQL = """
SELECT document, count(*), unhex(string_agg(hex_bytes, '' ORDER BY pos))
FROM id_positions JOIN vocabulary USING (token)
GROUP BY document
"""


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode each row to (doc_id, ids) using a `.tiktoken` rank file, without special tokens.

    Null or empty text produces no token ids. Duplicate rows and null document ids are preserved,
    and empty input returns an empty result.
    """
    return _apply_codec(select_texts(documents), ranks_path, "ids")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode (doc_id, ids) to (doc_id, decoded). Null `ids` count as empty; unknown ids raise.

    `decoded` is binary because a token sequence may end partway through a multi-byte character.
    """
    return _apply_codec(
        encoded.select(col("doc_id").cast("bigint"), "ids"), ranks_path, "decoded"
    )


def round_trip(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode the documents in a single pass, returning (doc_id, ids, decoded)."""
    return _apply_codec(select_texts(documents), ranks_path, "ids", "decoded")


class DuckDBBpeCodec:
    """BPE encoder and decoder backed by DuckDB merge and vocabulary tables."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._database = duckdb.connect(config={"threads": "1"})
        self._create("merges", _build_merge_table(ranks))
        hex_tokens = [token.hex() for token in ranks]
        self._create(
            "vocabulary", {"token": list(ranks.values()), "hex_bytes": hex_tokens}
        )
        self.encode = tokens.CachingEncoder(self._encode_texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        doc_indices = arrays.offsets_to_segment_ids(offsets)
        doc_chunks = [[] for _ in offsets[1:]]
        for start in range(0, len(ids), ROWS_PER_QUERY):
            rows = slice(start, start + ROWS_PER_QUERY)
            positions = np.arange(len(ids[rows]), dtype=np.int32)
            columns = {
                "document": doc_indices[rows],
                "pos": positions,
                "token": ids[rows],
            }
            self._database.register("id_positions", pa.table(columns))
            decoded = self._database.execute(CONCATENATE_TOKENS_SQL).fetchall()
            if sum(count for _, count, _ in decoded) != len(positions):
                raise ValueError("an id is not in the vocabulary")
            for doc_index, _, chunk in decoded:
                doc_chunks[doc_index].append(chunk)
        return [b"".join(chunks) for chunks in doc_chunks]

    def _create(self, table_name: str, columns: dict) -> None:
        self._database.register("given", pa.table(columns))
        self._database.execute(f"CREATE TABLE {table_name} AS SELECT * FROM given")
        self._database.unregister("given")

    def _encode_texts(self, texts: pa.Array) -> tokens.EncodedBatch:
        words_per_text = [self._split(text) for text in tokens.as_strings(texts)]
        words = pa.array(
            [word for words in words_per_text for word in words], pa.string()
        ).cast(pa.binary())
        lengths = np.diff(arrays.flat_values(words)[1])
        short_indices = np.flatnonzero(lengths <= MAX_RECURSIVE_BYTES)
        encoded_chunks = [
            self._contract(words, short_indices[rows])
            for rows in arrays.slices_by_size(lengths[short_indices], ROWS_PER_QUERY)
        ]
        for word_index in np.flatnonzero(lengths > MAX_RECURSIVE_BYTES):
            ids = merge_long_word(words[word_index].as_py(), self._ranks)
            encoded_chunks.append((np.full(len(ids), word_index), np.array(ids)))
        word_indices, ids = map(np.concatenate, zip(*encoded_chunks))
        order = np.argsort(word_indices, kind="stable")
        word_offsets = arrays.lengths_to_offsets(
            [len(words) for words in words_per_text]
        )
        return ids[order].astype(tokens.ID_TYPE), np.searchsorted(
            word_indices[order], word_offsets
        )

    def _contract(
        self, words: pa.Array, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to the selected words and return (word indices, token ids) in order."""
        data, offsets = arrays.flat_values(words.take(word_indices))
        lengths = np.diff(offsets)
        ids = self._byte_ids[data]
        next_ids = np.roll(ids, -1)
        next_ids[offsets[1:] - 1] = -1
        columns = {
            "word": np.repeat(word_indices, lengths).astype(np.int32),
            "pos": arrays.ranges(0, lengths).astype(np.int32),
            "token": ids,
            "follower": next_ids,
        }
        self._database.register("byte_positions", pa.table(columns))
        result = self._database.execute(BPE_MERGE_SQL).fetchnumpy()
        return np.asarray(result["word"]), np.asarray(result["token"])


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges in O(n log n) using a heap, in the same order as the recursive query."""
    start_to_stop = {start: start + 1 for start in range(len(word))}
    stop_to_start = {stop: start for start, stop in start_to_stop.items()}
    queue = []

    def push_candidate(boundary: int) -> None:
        if boundary in stop_to_start and boundary in start_to_stop:
            start = stop_to_start[boundary]
            stop = start_to_stop[boundary]
            if word[start:stop] in ranks:
                heapq.heappush(queue, (ranks[word[start:stop]], start, boundary, stop))

    for boundary in range(1, len(word)):
        push_candidate(boundary)
    while queue:
        _, start, boundary, stop = heapq.heappop(queue)
        if start_to_stop.get(start) == boundary and start_to_stop.get(boundary) == stop:
            del start_to_stop[boundary], stop_to_start[boundary]
            start_to_stop[start], stop_to_start[stop] = stop, start
            push_candidate(start)
            push_candidate(stop)
    return [ranks[word[start:stop]] for start, stop in sorted(start_to_stop.items())]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file, where each line holds a base64-encoded token and its rank."""
    with open(path, "rb") as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def _build_merge_table(ranks: dict[bytes, int]) -> dict[str, np.ndarray]:
    """List every two-token split of each token, since rank depends only on the merged bytes."""
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    left, right, rank = np.array(merges, np.int32).reshape(-1, 3).T.copy()
    return {"token": left, "follower": right, "rank": rank.astype(np.int64)}


@lru_cache(maxsize=1)
def _load_codec(ranks_path: str) -> DuckDBBpeCodec:
    return DuckDBBpeCodec(read_ranks(ranks_path))


def _apply_codec(df: DataFrame, ranks_path: str, *outputs: str) -> DataFrame:
    prepare_executors(df.sparkSession)
    schema = ", ".join(["doc_id bigint", *[f"{name} binary" for name in outputs]])
    return df.mapInArrow(partial(_run_codec_on_batches, ranks_path, outputs), schema)


def _run_codec_on_batches(
    ranks_path: str, outputs: tuple[str, ...], batches: Batches
) -> Batches:
    if "ids" in outputs:
        batches = small_batches(batches, ARROW_BATCH_BYTES)
    for batch in batches:
        codec = _load_codec(ranks_path)
        if "ids" in outputs:
            batch = batch.append_column(
                "ids", arrays.to_binary_array(*codec.encode(batch["text"]))
            )
        if "decoded" in outputs:
            decoded = codec.decode(*arrays.flat_values(batch["ids"], tokens.ID_TYPE))
            batch = batch.append_column("decoded", pa.array(decoded, pa.binary()))
        yield batch.select(["doc_id", *outputs])
