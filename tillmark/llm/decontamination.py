"""Benchmark decontamination: find and remove benchmark passages that have leaked into training text.

Every window of consecutive words (word n-gram) in a benchmark item is added to a broadcast hash index. Each document's
windows are looked up by hash, and candidates are compared word for word to rule out collisions. If the benchmark fits
in a single broadcast, the documents are scanned once with no shuffle.
"""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillmark.errors import TillmarkError
from tillmark.llm.batches import (
    batch_udf,
    make_list_array,
    offsets_to_parent_indices,
    make_struct_array,
)
from tillmark.llm.columns import (
    remove_spans,
    nest_row,
    other_columns_as_strings,
    unnest_row,
    sanitize_utf8,
)
from tillmark.llm.words import TokenizedTexts
from tillmark.operators.frames import union_all
from tillmark.operators.joins import left_join_lookup
from tillmark.sources.scratch import Scratch

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# The hash index is about 30 times the size of the text it is built from.
MAX_BROADCAST_TEXT_BYTES = 4 << 20

_SPANS_SCHEMA = "array<struct<start: int, end: int, first_word: int, n_words: int>>"
_SCAN_RESULT_SCHEMA = f"struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, spans: {_SPANS_SCHEMA}>"
_SLOTS_PER_WINDOW = 32


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    percent: float = CONTAMINATED_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` columns to the documents.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item shorter than ``window_words`` forms a single
    window. A word is matched if it falls within an occurrence of any window; ``spans`` holds the runs of matched words,
    and ``item_ids`` the distinct matching items, sorted as strings. A document is contaminated if at least one word
    is matched and matched words make up at least ``percent`` percent of its words.

    A benchmark larger than ``max_broadcast_bytes`` is split into chunks. The documents are scanned once per chunk and
    only the matches are stored; the result is the same. An error is raised only if a single item exceeds the limit.

    Null and empty texts have no words, so such documents are clean and such items are ignored. An item with a null ID
    still matches but is omitted from ``item_ids``. Each row is evaluated independently on its full text, so duplicate
    rows get identical results.
    """
    scanned_df = _scan_documents(
        documents, benchmark, text, window_words, percent, max_broadcast_bytes
    )
    return unnest_row(
        scanned_df, **{name: col(name) for name in scanned_df.columns[1:]}
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags as contaminated with the same options."""
    return unnest_row(
        _scan_documents(documents, benchmark, text, **options).filter(
            "NOT contaminated"
        )
    )


def cut_contamination(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Remove the spans reported by :func:`find_contamination`, keeping every document. Null text stays null."""
    scanned_df = _scan_documents(documents, benchmark, text, **options)
    return unnest_row(
        scanned_df, **{text: remove_spans(col("row")[text], col("spans"))}
    )


class BenchmarkWindowIndex:
    """Index of benchmark windows, storing hashes for fast lookup and the window text for exact verification."""

    def __init__(self, items: pa.Table, window_words: int):
        tokens = TokenizedTexts(items["text"].combine_chunks())
        item_ids = items["item_id"].to_pylist()
        widths = np.minimum(np.diff(tokens.bounds), window_words)[tokens.text_of]
        starts = np.flatnonzero(tokens.fit(np.arange(len(widths)), widths))
        widths = widths[starts]

        self._widths = np.unique(widths).tolist()
        self._hashes = np.unique(tokens.phrases.of(starts, starts + widths))
        self._slot_mask = (
            1 << (_SLOTS_PER_WINDOW * len(self._hashes)).bit_length()
        ) - 1
        self._occupied = np.zeros(self._slot_mask + 1, bool)
        self._occupied[self._hashes & self._slot_mask] = True
        self._items = defaultdict(list)
        for start, width, item_idx in zip(
            starts.tolist(), widths.tolist(), tokens.text_of[starts].tolist()
        ):
            self._items[tokens.spelling(start, width)].append(item_ids[item_idx])

    def occurrences(
        self, tokens: TokenizedTexts
    ) -> tuple[list[int], list[int], list[set[str]]]:
        """Return the starting word index and width of every window match, and the matching item IDs for each text."""
        starts = []
        widths = []
        matches_by_text = [set() for _ in tokens.bounds[1:]]
        for width in self._widths:
            for start in self._hash_hits(tokens, width).tolist():
                if (window_text := tokens.spelling(start, width)) in self._items:
                    starts.append(start)
                    widths.append(width)
                    matches_by_text[tokens.text_of[start]].add(window_text)
        return (
            starts,
            widths,
            [
                {item_id for window in matches for item_id in self._items[window]}
                - {None}
                for matches in matches_by_text
            ],
        )

    def _hash_hits(self, tokens: TokenizedTexts, width: int) -> np.ndarray:
        hashes = tokens.phrases.windows(width)
        starts = np.flatnonzero(
            self._occupied[(hashes & self._slot_mask).view(np.int64)]
        )
        nearest_hashes = self._hashes.take(
            np.searchsorted(self._hashes, hashes[starts]), mode="clip"
        )
        return starts[(nearest_hashes == hashes[starts]) & tokens.fit(starts, width)]


def _scan_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str,
    window_words: int = WINDOW_WORDS,
    percent: float = CONTAMINATED_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    *earlier_chunks, last_chunk = _parts(benchmark, max_broadcast_bytes)
    if earlier_chunks:
        hits_df = _find_benchmark_hits(
            documents.select(sanitize_utf8(text).alias("text")),
            earlier_chunks,
            window_words,
        )
        salt = xxhash64(
            spark_partition_id(), *other_columns_as_strings(documents, text)
        )
        nested_df = nest_row(
            documents, digest=sha2(sanitize_utf8(text), 256)
        ).withColumn("spread", salt)
        nested_df = left_join_lookup(nested_df, hits_df, "digest", "spread")
    else:
        nested_df = nest_row(documents, found=lit(None).cast(_SCAN_RESULT_SCHEMA))
    windows = _broadcast_windows(last_chunk, window_words)
    nested_df = nested_df.withColumn(
        "found", _scan(windows, sanitize_utf8(col("row")[text]), col("found"))
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= percent * col("n_words")
    )
    return nested_df.select("row", "found.*").withColumn(
        "contaminated", is_contaminated
    )


def _find_benchmark_hits(
    texts: DataFrame, chunks: list[DataFrame], window_words: int
) -> DataFrame:
    """Return the ``digest`` and combined matches (``found``) of each distinct text that matches any chunk."""
    spark, hit_dfs = texts.sparkSession, []
    with Scratch(spark, "benchmark-passes") as scratch:
        for chunk in chunks:
            windows = _broadcast_windows(chunk, window_words)
            scanned_df = texts.withColumn(
                "found",
                _scan(windows, col("text"), lit(None).cast(_SCAN_RESULT_SCHEMA)),
            )
            matched_df = scanned_df.filter("found.n_hit > 0").select(
                sha2("text", 256).alias("digest"), "found.*"
            )
            hit_dfs.append(scratch.save(matched_df))
            windows.destroy()
        # Duplicate texts have identical matches, so collect_set keeps at most one entry per chunk.
        merged_hits = struct(
            *(flatten(collect_set(name)).alias(name) for name in ("spans", "item_ids"))
        )
        return Scratch(spark, "benchmark-hits").save(
            union_all(hit_dfs).groupBy("digest").agg(merged_hits.alias("found"))
        )


def _broadcast_windows(chunk: DataFrame, window_words: int) -> Broadcast:
    return chunk.sparkSession.sparkContext.broadcast(
        BenchmarkWindowIndex(chunk.toArrow(), window_words)
    )


def _scan(windows: Broadcast, text: Column, earlier_hits: Column) -> Column:
    return batch_udf(partial(_scan_windows, windows), _SCAN_RESULT_SCHEMA)(
        text, earlier_hits["spans"], earlier_hits["item_ids"]
    )


def _parts(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the benchmark into one or more chunks, each verified to be no larger than ``max_bytes``."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_utf8("text").alias("text")
    )
    items = items.filter("text <> ''")
    item_bytes = octet_length(concat_ws("", "item_id", "text"))
    total_bytes, largest_item_bytes = items.select(
        F.sum(item_bytes), F.max(item_bytes)
    ).first()
    if (total_bytes or 0) <= max_bytes:
        return [items]
    if largest_item_bytes > max_bytes:
        raise TillmarkError(
            f"a benchmark item has {largest_item_bytes} bytes; raise max_broadcast_bytes to at least that"
        )
    items = Scratch(benchmark.sparkSession, "benchmark").save(items.distinct())
    num_chunks = math.ceil(total_bytes / max_bytes)
    while True:
        bucket = pmod(xxhash64("item_id", "text"), lit(num_chunks))
        bytes_by_bucket = dict(items.groupBy(bucket).agg(F.sum(item_bytes)).collect())
        if max(bytes_by_bucket.values()) <= max_bytes:
            return [
                items.filter(bucket == bucket_id)
                for bucket_id in sorted(bytes_by_bucket)
            ]
        num_chunks = math.ceil(1.25 * num_chunks)


def _scan_windows(
    windows: Broadcast,
    texts: pa.Array,
    earlier_spans: pa.Array,
    earlier_items: pa.Array,
) -> dict:
    """Match each text against one benchmark chunk and merge in the matches from earlier chunks."""
    tokens = TokenizedTexts(texts)
    word_starts, widths, ids_by_text = windows.value.occurrences(tokens)
    for offset, spans in zip(tokens.bounds.tolist(), earlier_spans.to_pylist()):
        word_starts += [offset + span["first_word"] for span in spans or ()]
        widths += [span["n_words"] for span in spans or ()]
    item_ids = [
        sorted(ids.union(earlier_ids or ()))
        for ids, earlier_ids in zip(ids_by_text, earlier_items.to_pylist())
    ]

    word_starts, word_counts = _merge_word_ranges(
        np.array(word_starts, np.int64), np.array(widths, np.int64), tokens
    )
    span_offsets = np.searchsorted(word_starts, tokens.bounds)
    starts, ends = tokens.spans(word_starts, word_counts)
    return {
        "n_words": np.diff(tokens.bounds),
        "n_hit": np.bincount(
            offsets_to_parent_indices(span_offsets), word_counts, len(texts)
        ),
        "item_ids": item_ids,
        "spans": make_list_array(
            span_offsets,
            make_struct_array(
                start=starts,
                end=ends,
                first_word=tokens.positions(word_starts),
                n_words=word_counts,
            ),
        ),
    }


def _merge_word_ranges(
    starts: np.ndarray, widths: np.ndarray, tokens: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word ranges within each text."""
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate((starts + widths)[order])
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = (starts[1:] > max_ends[:-1]) | (
        np.diff(tokens.text_of[starts]) > 0
    )
    return (
        starts[is_range_start],
        max_ends[np.roll(is_range_start, -1)] - starts[is_range_start],
    )
