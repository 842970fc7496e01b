"""Pack documents into training sequences using best-fit decreasing.

The method is from Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). A document is split only
if it exceeds the context window. Chunks are packed longest first, each into the open sequence with the tightest fit.

Chunks are hash-partitioned into shards that are packed independently. Spark sorts each shard, and the chunks are then
streamed against a segment tree of open sequences, so no task holds a whole shard's tokens in memory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillmark.llm.batches import batch_udf, make_list_array, map_batches, to_utf8_buffer
from tillmark.llm.columns import nest_row, unnest_row
from tillmark.llm.crowds import find_hot_keys
from tillmark.llm.tokens import ID_TYPE, default_tokenizer_file, token_windows

CONTEXT_WINDOW = 1024
EOS_TOKEN_ID = 0

# Each shard leaves about one partially filled sequence, so larger shards would save almost no padding.
SHARD_DOCUMENTS = 4096

_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class Shards:
    """Hash partitioning of chunks into ``count`` shards by id. ``crowded`` lists the hashes of hot ids to salt."""

    count: int
    crowded: tuple[int, ...] = ()

    @classmethod
    def of(cls, documents: DataFrame, id_column: str = "doc_id") -> "Shards":
        """Size shards to about ``SHARD_DOCUMENTS`` chunks shorter than the window each. Reads only the id column."""
        row_count = documents.count()
        hot_keys = find_hot_keys(documents.select(xxhash64(id_column)), row_count)
        return cls(max(1, math.ceil(row_count / SHARD_DOCUMENTS)), tuple(hot_keys))

    def deal(self, df: DataFrame) -> DataFrame:
        """Add ``shard`` to chunks nested in ``row`` and repartition so shard counts per task differ by at most one.

        Chunks of a hot id are salted by content and by input partition, which also spreads identical chunks.
        """
        # Unlike a row's position, its partition id is stable across task retries.
        salt = when(
            xxhash64("row.doc_id").isin(*self.crowded),
            xxhash64("row", spark_partition_id()),
        )
        shard = pmod(
            xxhash64("row.doc_id", "row.start", "row.length", salt), lit(self.count)
        ).cast("int")
        shards_per_task = max(
            1,
            self.count // int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        return df.withColumn("shard", shard).repartitionById(
            math.ceil(self.count / shards_per_task), "shard"
        )


def pack_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    tokenizer_file: str | None = None,
    window: int = CONTEXT_WINDOW,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Split documents with :func:`chunk_documents` and assign the chunks to sequences with :func:`pack_chunks`."""
    chunks = chunk_documents(documents, id_column, text, tokenizer_file, window, end_id)
    return pack_chunks(chunks, Shards.of(documents, id_column), window)


def chunk_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    tokenizer_file: str | None = None,
    window: int = CONTEXT_WINDOW,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into full windows and at most one shorter chunk.

    The output columns are ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    (four little-endian bytes per token). Null or empty text yields one chunk containing only ``end_id``. Every row is
    treated as a separate document, even if it is a duplicate or has a null id.
    """
    windows = token_windows(
        text, tokenizer_file or default_tokenizer_file(), window, end_id
    )
    tokenized = documents.select(
        col(id_column).alias("doc_id"), windows.alias("windows")
    )
    doc_tokens = f"(size(windows) - 1L) * {window} + length(element_at(windows, -1)) DIV {ID_TYPE.itemsize}"
    tokenized = tokenized.withColumn("doc_tokens", expr(doc_tokens))
    chunks = tokenized.selectExpr(
        "doc_id", "doc_tokens", "posexplode(windows) AS (number, ids)"
    )
    start = f"number * {window}L AS start"
    length = f"length(ids) DIV {ID_TYPE.itemsize} AS length"
    return chunks.selectExpr("doc_id", start, length, "doc_tokens", "ids")


def pack_chunks(
    pieces: DataFrame, shards: Shards, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``. Sequences are filled contiguously from offset 0.

    ``pieces`` needs ``doc_id``, ``start``, and a ``length`` from 1 to ``window``; any other length fails the job. Ties
    on length are broken by ``doc_id`` and ``start``, so packing is deterministic across task retries.
    Sequence ids are unique but not consecutive. Unless there are hot ids, they don't depend on the input partitioning.
    """
    sharded = shards.deal(nest_row(pieces, length=col("length")))
    sharded = sharded.sortWithinPartitions(
        "shard", desc("length"), "row.doc_id", "row.start", xxhash64("row")
    )
    schema = (
        StructType([sharded.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = map_batches(sharded, partial(_pack_best_fit, window), schema)
    return unnest_row(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(
    pieces: DataFrame, window: int = CONTEXT_WINDOW, pad_id: int = EOS_TOKEN_ID
) -> DataFrame:
    """Return one row per sequence, with ``input_ids`` padded to the window, ``n_tokens``, and chunk ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("n_tokens")
    )
    token_ids = batch_udf(_concat_token_ids, "array<int>")("pieces.ids")
    padding = array_repeat(lit(pad_id), (window - col("n_tokens")).cast("int"))
    input_ids = concat(token_ids, padding).alias("input_ids")
    return sequences.select(
        "sequence_id", input_ids, "n_tokens", col("pieces.offset").alias("offsets")
    )


class OpenSequences:
    """Sequences indexed by remaining capacity, in a segment tree whose nodes store their subtree's maximum capacity."""

    def __init__(self, window: int):
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._waiting: dict[int, list[int]] = {}
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting sequence, or a new one if none fits. Return its index and the offset."""
        if not 0 < (length or 0) <= self._window:
            raise ValueError(
                f"a piece of length {length} doesn't fit a window of {self._window}"
            )
        if self._greatest[1] < length:
            sequence_index = self._opened
            capacity = self._window
            self._opened += 1
        else:
            capacity = self._tightest(length)
            sequence_index = self._waiting[capacity].pop()
            self._refresh(capacity)
        if capacity > length:
            self._waiting.setdefault(capacity - length, []).append(sequence_index)
            self._refresh(capacity - length)
        return sequence_index, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._greatest[node] = capacity if self._waiting[capacity] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def _pack_best_fit(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_shard, sequences = None, None
    for batch in batches:
        assignments = np.zeros((2, len(batch)), np.int64)
        for i, (shard, length) in enumerate(
            zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
        ):
            if shard != current_shard:
                current_shard = shard
                sequences = OpenSequences(window)
            sequence_index, offset = sequences.place(length)
            assignments[:, i] = shard << _SEQUENCE_BITS | sequence_index, offset
        yield pa.record_batch(
            {
                "row": batch["row"],
                "sequence_id": assignments[0],
                "offset": assignments[1],
            }
        )


def _concat_token_ids(pieces: pa.Array) -> pa.Array:
    data, byte_offsets = to_utf8_buffer(pieces.flatten())
    list_offsets = pieces.offsets.to_numpy()
    return make_list_array(
        byte_offsets[list_offsets - list_offsets[0]] // ID_TYPE.itemsize,
        data.view(ID_TYPE),
    )
