"""Document fingerprinting based on locally consistent parsing.

A text's bytes are grouped into short phrases and each phrase is replaced by its content hash. The hashes are then parsed
the same way, level by level, until a single root hash remains. Phrase boundaries are chosen by deterministic coin
tossing (Cole and Vishkin, 1986; Sahinalp and Vishkin, 1994), which depends on only a few neighbours. A substring is
therefore parsed identically at any offset, except for a few phrases at its ends on each level.

A fingerprint consists of the root hash, for exact duplicate detection, and a sample of the other hashes, for similarity
estimation. Everything is computed per row, with no shuffle.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline

from tillmark.llm.batches import (
    batch_udf,
    make_list_array,
    offsets_to_parent_indices,
    make_struct_array,
    to_utf8_buffer,
)
from tillmark.llm.columns import sanitize_utf8
from tillmark.llm.hashing import RangeHasher, mix

SAMPLE_SIZE = 64

# Phrases below this level (under about 20 bytes) recur by chance, so they only fill out the samples of short texts.
MIN_SAMPLE_LEVEL = 3

# Four rounds reduce 64-bit hashes to six labels, whose local maxima are two to ten positions apart.
_COIN_TOSS_ROUNDS = 4
_NAME_BITS = 30
_SIGNATURES_SCHEMA = "array<struct<level: int, start_byte: int, name: bigint>>"


class ParseLevel(NamedTuple):
    """One parse level for a batch of texts: each phrase's hash (``names``), text index and byte offset in the batch."""

    number: int
    names: np.ndarray
    text_of: np.ndarray
    starts: np.ndarray


def fingerprint(text: Column | str, sample_size: int = SAMPLE_SIZE) -> Column:
    """Fingerprint the full text as 16 hex digits, a colon, and 8 digits per sampled hash. Null is treated as empty."""
    return batch_udf(partial(_compute_fingerprints, sample_size), "string")(
        sanitize_utf8(text)
    )


def fingerprint_documents(
    documents: DataFrame, text: str = "text", sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Add a :func:`fingerprint` column. It depends only on the text, so duplicate rows get identical fingerprints."""
    return documents.withColumn("fingerprint", fingerprint(text, sample_size))


def fingerprint_similarity(
    left: Column | str, right: Column | str, sample_size: int = SAMPLE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    Identical texts score 1, even if empty. The result is null if either fingerprint is null.
    """
    return batch_udf(partial(_estimate_jaccard_batch, sample_size), "double")(
        left, right
    )


def phrase_signatures(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return one row per phrase at every level, with ``doc_id``, ``level``, ``start_byte`` and ``name`` (its hash).

    Join on ``name`` to find shared substrings regardless of their offsets. Empty texts produce no rows.
    """
    signatures = batch_udf(_compute_signatures, _SIGNATURES_SCHEMA)(sanitize_utf8(text))
    return documents.select(
        col(id_column).alias("doc_id"), signatures.alias("all")
    ).select("doc_id", inline("all"))


def _iter_levels(data: np.ndarray, offsets: np.ndarray) -> Iterator[ParseLevel]:
    """Yield the parse levels of a whole batch of texts, bottom-up. Each text's last level has a single phrase."""
    level = ParseLevel(
        0, data + np.uint64(1), offsets_to_parent_indices(offsets), np.arange(len(data))
    )
    while len(level.names):
        level = _build_next_level(_collapse_runs(level))
        yield level
        is_text_start = _run_start_mask(level.text_of)
        if (is_root := is_text_start & np.roll(is_text_start, -1)).any():
            level = ParseLevel(
                level.number, *(values[~is_root] for values in level[1:])
            )


def _collapse_runs(level: ParseLevel) -> ParseLevel:
    """Collapse each run of equal hashes into a single hash, since coin tossing requires adjacent values to differ."""
    is_run_start = _run_start_mask(level.text_of) | _run_start_mask(level.names)
    if is_run_start.all():
        return level
    run_starts = np.flatnonzero(is_run_start)
    hashes = level.names[run_starts]
    run_lengths = np.diff(run_starts, append=len(is_run_start))
    repeat_indices = np.flatnonzero(run_lengths > 1)
    hashes[repeat_indices] = mix(
        mix(hashes[repeat_indices]) + run_lengths[repeat_indices].view(np.uint64)
    )
    return ParseLevel(
        level.number, hashes, level.text_of[run_starts], level.starts[run_starts]
    )


def _build_next_level(level: ParseLevel) -> ParseLevel:
    """Build the next parse level.

    Phrases begin at the start of each text and at local maxima of the labels, except at a text's second or last position.
    """
    is_text_start = _run_start_mask(level.text_of)
    labels = level.names
    text_starts = np.flatnonzero(is_text_start)
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _coin_toss_labels(labels, text_starts)
    is_phrase_start = is_text_start.copy()
    is_phrase_start[1:-1] |= (
        (labels[1:-1] > labels[:-2])
        & (labels[1:-1] > labels[2:])
        & ~is_text_start[:-2]
        & ~is_text_start[2:]
    )
    phrase_starts = np.flatnonzero(is_phrase_start)
    hashes = RangeHasher(level.names).of(
        phrase_starts, np.append(phrase_starts[1:], len(is_phrase_start))
    )
    return ParseLevel(
        level.number + 1,
        hashes,
        level.text_of[phrase_starts],
        level.starts[phrase_starts],
    )


def _coin_toss_labels(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Run one round of deterministic coin tossing, keeping adjacent labels distinct.

    Each new label encodes the position and value of the lowest bit that differs from the preceding label.
    """
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _compute_fingerprints(sample_size: int, texts: pa.Array) -> list[str]:
    root_hashes, sort_keys = np.zeros(len(texts), np.uint64), [np.zeros(0, np.uint64)]
    for level in _iter_levels(*to_utf8_buffer(texts)):
        text_starts = np.flatnonzero(_run_start_mask(level.text_of))
        root_hashes[level.text_of[text_starts]] = level.names[text_starts]
        level_penalty = max(MIN_SAMPLE_LEVEL - level.number, 0) << _NAME_BITS
        sort_keys.append(
            level.text_of.view(np.uint64) << 32
            | level_penalty
            | level.names >> (64 - _NAME_BITS)
        )
    sort_keys = np.sort(np.concatenate(sort_keys))
    sort_keys = sort_keys[_run_start_mask(sort_keys)]
    offsets = np.searchsorted(
        sort_keys, np.arange(len(texts) + 1, dtype=np.uint64) << 32
    ).tolist()
    samples = (
        sort_keys[start:end][:sample_size].astype(">u4").tobytes().hex()
        for start, end in pairwise(offsets)
    )
    return [
        f"{root:016x}:{sample}" for root, sample in zip(root_hashes.tolist(), samples)
    ]


def _compute_signatures(texts: pa.Array) -> pa.Array | list:
    data, offsets = to_utf8_buffer(texts)
    if not len(data):
        return [[]] * len(texts)
    levels = (
        (np.full(len(level.names), level.number), *level[1:])
        for level in _iter_levels(data, offsets)
    )
    level_numbers, hashes, text_indices, starts = map(np.concatenate, zip(*levels))
    order = np.argsort(text_indices, kind="stable")
    phrases = make_struct_array(
        level=level_numbers,
        start_byte=starts - offsets[text_indices],
        name=hashes.view(np.int64),
    ).take(order)
    return make_list_array(
        np.searchsorted(text_indices[order], np.arange(len(offsets))), phrases
    )


def _estimate_jaccard_batch(
    sample_size: int, lefts: pa.Array, rights: pa.Array
) -> list[float | None]:
    pairs = zip(lefts.to_pylist(), rights.to_pylist())
    return [
        None if None in pair else _estimate_jaccard(*pair, sample_size)
        for pair in pairs
    ]


def _estimate_jaccard(left: str, right: str, sample_size: int) -> float:
    """Return the bottom-k Jaccard estimate: the fraction of the union's k smallest hashes that are in both samples."""
    if left == right:
        return 1.0
    left_hashes, right_hashes = (
        set(np.frombuffer(bytes.fromhex(fp.partition(":")[2]), ">u4").tolist())
        for fp in (left, right)
    )
    bottom_k = sorted(left_hashes | right_hashes)[:sample_size]
    return len((left_hashes & right_hashes).intersection(bottom_k)) / max(
        len(bottom_k), 1
    )
