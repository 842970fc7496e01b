"""Substring deduplication: find and remove passages that are exact or near duplicates of text in an earlier document.

1. Winnowing selects a sparse set of seeds (short word n-grams) such that identical spans select identical seeds.
2. Each seed is joined to its first occurrence in the corpus. A seed shared by a million documents therefore produces
   a million anchors rather than one per pair of documents.
3. The anchors between two documents are chained, and the texts are aligned along each chain. Each chain is aligned
   against an excerpt of its source, which is widened repeatedly while the alignment comes close to its boundary.
4. A duplicate is missed only if each of its seeds first occurred somewhere else. Neighbouring seeds of this kind are
   therefore paired, with and without the content between them, and the pairs are joined, chained and aligned like seeds.
5. Spans that consist of such seeds are also joined on a hash of every window of ``min_words`` words.

Barring hash collisions, this finds every word in a run of ``min_words`` words that also occurs in an earlier document.
An edited passage is aligned with each document in which one of its seeds or pairs first occurred. Two texts always
share a seed if they have ``seed_words + winnow - 1`` consecutive words in common, and are likely to with far fewer.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    min_by,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tillmark.llm.batches import (
    batch_udf,
    make_list_array,
    concat_ranges,
    make_struct_array,
    to_python,
)
from tillmark.llm.chaining import (
    Alignment,
    align_chain,
    find_collinear_chains,
    look_ahead,
)
from tillmark.llm.columns import remove_spans, nest_row, unnest_row, sanitize_utf8
from tillmark.llm.hashing import mix
from tillmark.llm.words import TokenizedTexts
from tillmark.operators.frames import union_all
from tillmark.operators.joins import fits_broadcast, left_join_lookup
from tillmark.session import prompt_shuffle_cleanup
from tillmark.sources.scratch import Scratch

# Texts are aligned as 16-bit hashes of their words, which take a third of the space of the words themselves.
_WORD_CODE_DTYPE = np.dtype(np.uint16)

# Multiplier applied to the margin each time a source excerpt turns out to be too short.
_WIDENING_FACTOR = 16

_SEED_FIELDS = "seed: bigint, word: int, again: boolean"
_INDEX_SCHEMA = f"struct<codes: binary, seeds: array<struct<{_SEED_FIELDS}>>>"
_CHAIN_FIELDS = "source_id: bigint, words: array<int>, source_words: array<int>"
_CHAINS_SCHEMA = f"array<struct<{_CHAIN_FIELDS}>>"
_PASSAGE_SCHEMA = "struct<start: int, end: int, n_words: int, source_id: bigint, source_word: int, identity: double>"
_PAIRS_SCHEMA = f"array<struct<{_SEED_FIELDS}, places: array<int>>>"
_UNRESOLVED_SPANS_SCHEMA = f"array<struct<{_SEED_FIELDS}, start: int, end: int>>"
_ALIGNMENT_SCHEMA = (
    f"struct<passages: array<{_PASSAGE_SCHEMA}>, unsettled: {_UNRESOLVED_SPANS_SCHEMA}, pairs: {_PAIRS_SCHEMA}, "
    f"clipped: array<struct<{_CHAIN_FIELDS}, margin: bigint>>>"
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds and seed density for the repeated-passage search.

    One seed is selected per window of ``winnow`` n-grams. If most n-grams of ``seed_words`` words recur by chance, as
    in trillions of words of natural text, longer seeds reduce the load on the second join.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    winnow: int = 16

    def __post_init__(self):
        if min(self.seed_words, self.winnow) < 1 or self.min_words < self.sure_words:
            raise ValueError(
                "min_words must be at least seed_words + winnow - 1, and all must be positive"
            )

    @property
    def sure_words(self) -> int:
        """Minimum span length, in words, that is guaranteed to contain a seed."""
        return self.seed_words + self.winnow - 1

    def accepts(self, alignment: Alignment) -> bool:
        return (
            alignment.end - alignment.start >= self.min_words
            and alignment.identity >= self.min_identity
        )


def find_repeated_passages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    search: PassageSearchConfig = PassageSearchConfig(),
) -> DataFrame:
    """Return one row per passage that also occurs in a document with a lower integer id. Passages may overlap.

    ``doc_id`` and ``text_hash`` identify the document, ``start``, ``end`` and ``n_words`` locate the passage, and
    ``source_id`` and ``source_word`` locate its source. ``identity`` is one minus the edits per word. Words are
    compared as in :mod:`tillmark.llm.words`.

    Rows with null or empty text or a null id are ignored. Rows that share an id are not matched against each other,
    and repeats within a single document are not reported. Texts are searched in full, regardless of length.
    """
    spark = documents.sparkSession
    docs = documents.select(
        col(id_column).cast("bigint").alias("doc_id"), sanitize_utf8(text).alias("text")
    ).dropna()
    with prompt_shuffle_cleanup(spark), Scratch(spark, "passage-search") as scratch:
        index_udf = batch_udf(partial(_index_texts, search), _INDEX_SCHEMA)
        index = scratch.save(
            docs.select("doc_id", index_udf("text").alias("index")).select(
                "doc_id", "index.*"
            )
        )
        align = partial(_align_documents, docs, index, search, scratch)
        first_pass = align(
            _build_chains(index.select("doc_id", inline("seeds")), search, scratch),
            reseed=True,
        )
        pair_chains = _build_chains(
            first_pass.select("doc_id", inline("pairs")), search, scratch
        ).filter("doc_id > source_id")
        passes, pending = [first_pass], pair_chains.unionByName(
            _clipped_chains(first_pass, scratch)
        )
        while not pending.isEmpty():
            passes.append(align(pending))
            pending = _clipped_chains(passes[-1], scratch)

        aligned_passages = _drop_nested_passages(
            union_all(passes).select("doc_id", "text_hash", inline("passages"))
        )
        unresolved_spans = first_pass.select("doc_id", "text_hash", inline("unsettled"))
        passages = aligned_passages.unionByName(
            _find_exact_passages(unresolved_spans, search, scratch)
        ).distinct()
        return Scratch(spark, "passages").save(passages)


def remove_repeated_passages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    search: PassageSearchConfig = PassageSearchConfig(),
) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages` from each text, keeping their first occurrence.

    Keeps all rows and adds ``n_removed_chars``, ``passages`` (with offsets into the original text) and
    ``shares_passage`` (also true for source documents). Null text stays null, and duplicate rows get the same result.
    """
    passages = find_repeated_passages(documents, id_column, text, search)
    passage = struct("text_hash", struct(*passages.columns[2:]).alias("place"))
    sources = passages.select(col("source_id").alias("doc_id")).distinct()
    matched_docs = passages.select("doc_id", passage.alias("passage")).unionByName(
        sources, allowMissingColumns=True
    )
    passages_by_doc = matched_docs.groupBy("doc_id").agg(
        collect_list("passage").alias("found")
    )

    df = nest_row(documents, doc_id=col(id_column).cast("bigint")).join(
        passages_by_doc, "doc_id", "left"
    )
    original_text = col("row")[text]
    df = df.withColumn(
        "text_hash", explode(array(xxhash64(sanitize_utf8(original_text))))
    )
    row_passages = F.filter("found", lambda x: x["text_hash"] == col("text_hash"))[
        "place"
    ]
    df = df.withColumn("passages", sort_array(coalesce(row_passages, array())))
    df = df.withColumn("rest", remove_spans(original_text, col("passages")))
    return unnest_row(
        df,
        **{text: col("rest")},
        n_removed_chars=coalesce(length(original_text) - length("rest"), lit(0)).cast(
            "bigint"
        ),
        passages=col("passages"),
        shares_passage=isnotnull("found"),
    )


def _build_chains(
    seeds: DataFrame, search: PassageSearchConfig, into: Scratch
) -> DataFrame:
    """Return one row per anchor chain between a document and the source where some of its seeds first occur."""
    with Scratch(seeds.sparkSession, "passage-seeds") as scratch:
        anchor = struct("source_id", "word", "source_word")
        anchors = _find_anchors(seeds, scratch)
        if "places" in seeds.columns:
            anchors = anchors.withColumn("word", explode("places"))
        anchors = anchors.groupBy("doc_id").agg(collect_list(anchor).alias("all"))
        chained = anchors.select(
            "doc_id", batch_udf(_chain_anchors, _CHAINS_SCHEMA)("all").alias("chains")
        )
        # Longer chains tolerate longer gaps, so their alignment needs a wider margin in the source.
        margin = search.min_words + floor(
            (array_max("source_words") - array_min("source_words")) / 2
        )
        return into.save(
            chained.select("doc_id", inline("chains")).withColumn("margin", margin)
        )


def _clipped_chains(aligned: DataFrame, into: Scratch) -> DataFrame:
    """Return the anchors of chains whose excerpts were too short, per document and source, with a wider ``margin``."""
    return into.save(aligned.select("doc_id", inline("clipped")).distinct())


def _align_documents(
    rows: DataFrame,
    index: DataFrame,
    search: PassageSearchConfig,
    into: Scratch,
    chains: DataFrame,
    reseed: bool = False,
) -> DataFrame:
    """Align each text along its chains. Return the ``passages`` and the ``clipped`` chains that need a wider excerpt.

    With ``reseed``, also return the seed ``pairs`` and unresolved spans (``unsettled``) used by later search passes.
    """
    sources = index.select(col("doc_id").alias("source_id"), "codes")
    if fits_broadcast(source_ids := chains.select("source_id")):
        sources = sources.join(
            broadcast(source_ids.distinct()), "source_id", "left_semi"
        )
    source_length = floor(length("codes") / _WORD_CODE_DTYPE.itemsize)
    start = greatest(array_min("source_words") - col("margin"), lit(0)).cast("int")
    end = least(
        array_max("source_words") + search.seed_words + col("margin"), source_length
    ).cast("int")
    codes = substring(
        "codes",
        start * _WORD_CODE_DTYPE.itemsize + 1,
        (end - start) * _WORD_CODE_DTYPE.itemsize,
    )
    excerpt_cols = (
        start.alias("first"),
        (end < source_length).alias("goes_on"),
        codes.alias("codes"),
    )
    chain = struct("source_id", "words", "source_words", "margin", *excerpt_cols)
    with_sources = left_join_lookup(chains, sources, "source_id", "doc_id").select(
        "doc_id", chain.alias("chain")
    )

    align_udf = batch_udf(partial(_align_chains, search, reseed), _ALIGNMENT_SCHEMA)
    result_cols = xxhash64("text").alias("text_hash"), align_udf(
        "text", "doc_id", "chains"
    ).alias("aligned")
    with Scratch(rows.sparkSession, "passage-excerpts") as scratch:
        excerpts = scratch.save(
            with_sources.groupBy("doc_id").agg(collect_list("chain").alias("chains"))
        )
        if not reseed and fits_broadcast(
            doc_ids := scratch.save(excerpts.select("doc_id"))
        ):
            rows = rows.join(broadcast(doc_ids), "doc_id", "left_semi")
        aligned = rows.join(excerpts, "doc_id").select("doc_id", *result_cols)
        return into.save(aligned.select("doc_id", "text_hash", "aligned.*"))


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another. For identical spans, keep the highest identity, then the earliest source."""
    order = "start", desc("end"), desc("identity"), "source_id", "source_word"
    preceding = (
        Window.partitionBy("doc_id", "text_hash")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_end = coalesce(F.max("end").over(preceding), lit(0))
    return (
        passages.withColumn("reach", max_end)
        .filter(col("end") > col("reach"))
        .drop("reach")
    )


def _find_anchors(seeds: DataFrame, scratch: Scratch) -> DataFrame:
    """Join later occurrences of each seed shared across documents to the ``source_id`` and position of the first."""
    first_occurrence = F.min("doc_id").alias("source_id"), min_by(
        "word", "doc_id"
    ).alias("source_word")
    seed_stats = (
        seeds.filter("NOT again")
        .groupBy("seed")
        .agg(*first_occurrence, count("*").alias("documents"))
    )
    shared = scratch.save(seed_stats.filter("documents > 1").drop("documents"))
    return left_join_lookup(seeds, shared, "seed", "doc_id", "word").filter(
        "doc_id > source_id OR word > source_word"
    )


def _find_exact_passages(
    unresolved_spans: DataFrame, search: PassageSearchConfig, scratch: Scratch
) -> DataFrame:
    """Find unresolved spans that also occur in an earlier document, merging those that are consecutive in both."""
    matches = _find_anchors(unresolved_spans, scratch).filter("doc_id > source_id")
    diagonal_keys = "doc_id", "text_hash", "source_id", "shift"
    run_id = col("word") - dense_rank().over(
        Window.partitionBy(*diagonal_keys).orderBy("word")
    )
    matches = matches.withColumn("shift", col("source_word") - col("word")).withColumn(
        "run", run_id
    )
    passages = matches.groupBy(*diagonal_keys, "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        (F.max("word") - F.min("word") + search.min_words).alias("n_words"),
        F.min("source_word").alias("source_word"),
    )
    return passages.drop("shift", "run").withColumn("identity", lit(1.0))


def _index_texts(search: PassageSearchConfig, texts: pa.Array) -> dict:
    words = TokenizedTexts(texts)
    hashes, seed_positions = _winnow_seeds(words, search)
    seed_positions = seed_positions[
        words.fit(np.arange(len(seed_positions)), search.sure_words)
    ]
    seed_positions = seed_positions[np.diff(seed_positions, prepend=-1) > 0]
    codes = [
        words.hashes[start:end].astype(_WORD_CODE_DTYPE).tobytes()
        for start, end in pairwise(words.bounds)
    ]
    return {
        "codes": codes,
        "seeds": _build_seed_lists(words, seed_positions, hashes[seed_positions]),
    }


def _winnow_seeds(
    words: TokenizedTexts, search: PassageSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash at each word and the position of the leftmost minimum in each window of ``winnow``."""
    hashes = words.phrases.windows(search.seed_words)
    window_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, search.winnow - width):
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    return hashes, (window_min & 0xFFFFFFFF).view(np.int64)


def _build_seed_lists(
    words: TokenizedTexts,
    starts: np.ndarray,
    hashes: np.ndarray,
    **extra_fields: np.ndarray,
) -> pa.Array:
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[
        np.unique(hashes + words.text_of[starts].view(np.uint64), return_index=True)[1]
    ] = False
    seeds = make_struct_array(
        seed=hashes.view(np.int64),
        word=words.positions(starts),
        again=is_duplicate,
        **extra_fields,
    )
    return make_list_array(np.searchsorted(starts, words.bounds), seeds)


def _chain_anchors(anchors: pa.Array) -> list[list[tuple]]:
    return [
        list(_iter_document_chains(doc_anchors)) for doc_anchors in to_python(anchors)
    ]


def _iter_document_chains(anchors: list[tuple[int, int, int]]) -> Iterator[tuple]:
    by_source = defaultdict(list)
    for source, word, source_word in anchors:
        by_source[source].append((word, source_word))
    return (
        (source, *zip(*chain))
        for source, group in by_source.items()
        for chain in find_collinear_chains(group)
    )


def _align_chains(
    search: PassageSearchConfig,
    reseed: bool,
    texts: pa.Array,
    doc_ids: pa.Array,
    chains: pa.Array,
) -> dict:
    words = TokenizedTexts(texts)
    codes = memoryview(words.hashes.astype(_WORD_CODE_DTYPE))
    is_anchor, is_resolved = np.zeros((2, len(codes)), bool)
    match_ends = np.zeros(len(codes), np.int64)
    passages, clipped = [], []
    for doc_id, doc_chains, (start, end) in zip(
        to_python(doc_ids), to_python(chains), pairwise(words.bounds.tolist())
    ):
        text, matches, edge_chains = codes[start:end], [], []
        if reseed:
            is_anchor[
                [
                    start + word
                    for _, positions, *_ in doc_chains
                    for word in positions
                    if word < len(text)
                ]
            ] = True
        for (
            source_id,
            doc_words,
            source_words,
            margin,
            excerpt_start,
            is_truncated,
            source_codes,
        ) in doc_chains:
            if source_id == doc_id:
                continue
            excerpt = memoryview(source_codes).cast(_WORD_CODE_DTYPE.char)
            anchors = list(zip(doc_words, source_words))
            for chain in [anchors] if reseed else find_collinear_chains(anchors):
                exact, fuzzy = align_chain(
                    text,
                    excerpt,
                    [(i, j - excerpt_start) for i, j in chain],
                    search.min_identity,
                )
                extend_left, extend_right = _can_extend_past_excerpt(
                    fuzzy, len(excerpt), search
                )
                extend_left = extend_left and excerpt_start > 0
                extend_right = extend_right and is_truncated
                if extend_left or extend_right:
                    low = (
                        0
                        if extend_left
                        else min(alignment.start for alignment in fuzzy)
                    )
                    high = (
                        len(text)
                        if extend_right
                        else max(alignment.end for alignment in fuzzy)
                    )
                    edge_chains.append((source_id, chain, margin, low, high))
                for match in filter(search.accepts, exact):
                    is_resolved[
                        start + match.start : start + match.end - search.min_words + 1
                    ] = True
                accepted = list(filter(search.accepts, exact + fuzzy))
                for alignment in exact + accepted:
                    match_ends[start + alignment.start] = max(
                        match_ends[start + alignment.start], start + alignment.end
                    )
                matches += [
                    (alignment, source_id, excerpt_start + alignment.source_start)
                    for alignment in accepted
                ]
        passages.append(list(_select_maximal_passages(matches, words, start)))
        clipped.append(
            _build_expansion_requests(
                edge_chains, [match for match, *_ in matches], len(text)
            )
            if edge_chains
            else []
        )

    candidates = _find_candidate_window_starts(words, is_anchor, search)
    candidates = candidates[~is_resolved[candidates]]
    starts, ends = words.spans(candidates, search.min_words)
    unresolved = _build_seed_lists(
        words,
        candidates,
        words.phrases.of(candidates, candidates + search.min_words),
        start=starts,
        end=ends,
    )
    pairs = _build_seed_pair_keys(words, is_anchor, match_ends, search)
    return {
        "passages": passages,
        "unsettled": unresolved,
        "pairs": pairs,
        "clipped": clipped,
    }


def _can_extend_past_excerpt(
    alignments: list[Alignment], excerpt_size: int, search: PassageSearchConfig
) -> tuple[bool, bool]:
    """Return whether any alignment could extend past the start of the excerpt, and whether any could past its end."""
    extend_left = extend_right = False
    for alignment in alignments:
        required_margin = look_ahead(alignment.length, search.min_identity)
        extend_left |= alignment.source_start < required_margin
        extend_right |= excerpt_size - alignment.source_end < required_margin
    return extend_left, extend_right


def _build_expansion_requests(
    edge_chains: list[tuple], accepted: list[Alignment], n_words: int
) -> list[tuple]:
    """Group chains that reached an excerpt edge by source, skipping any whose range ``low:high`` is fully matched.

    A text that repeats one line has a chain for every repeat. Grouping lets them share a single, wider excerpt.
    """
    is_unmatched = np.ones(n_words, bool)
    for alignment in accepted:
        is_unmatched[alignment.start : alignment.end] = False
    unmatched_cumsum = np.cumsum(np.append(0, is_unmatched))
    anchors = defaultdict(list)
    margins = defaultdict(int)
    for source_id, chain, margin, low, high in edge_chains:
        if unmatched_cumsum[high] > unmatched_cumsum[low]:
            anchors[source_id] += chain
            margins[source_id] = max(margins[source_id], margin * _WIDENING_FACTOR)
    return [
        (source_id, *zip(*group), margins[source_id])
        for source_id, group in anchors.items()
    ]


def _build_seed_pair_keys(
    words: TokenizedTexts,
    is_anchor: np.ndarray,
    match_ends: np.ndarray,
    search: PassageSearchConfig,
) -> pa.Array:
    """Build join keys for each pair of anchored seeds within ``min_words`` words, unless one match covers both.

    The key of the pair alone is unaffected by edits between the seeds. Keys that include an intervening seed, or all
    intervening words, are more selective. ``match_ends`` holds the end of the longest match starting at each word.
    """
    seeds = np.flatnonzero(is_anchor)
    seeds = seeds[words.fit(seeds, search.seed_words)]
    hashes = words.phrases.of(seeds, seeds + search.seed_words)
    # Periodic text selects the same seed repeatedly. Keep only the first and last seed of each such run.
    is_repeat = (
        (hashes[1:] == hashes[:-1])
        & (np.diff(seeds) <= search.winnow)
        & (np.diff(words.text_of[seeds]) == 0)
    )
    interior = np.flatnonzero(is_repeat[1:] & is_repeat[:-1]) + 1
    seeds = np.delete(seeds, interior)
    hashes = np.delete(hashes, interior)

    ends = seeds + search.seed_words
    right_starts = np.searchsorted(
        ends, np.maximum(np.maximum.accumulate(match_ends)[seeds], ends), "right"
    )
    right_stops = np.searchsorted(
        seeds,
        np.minimum(
            seeds + search.min_words + 1, words.bounds[words.text_of[seeds] + 1]
        ),
    )
    counts = np.maximum(right_stops - right_starts, 0)
    left = np.repeat(np.arange(len(seeds)), counts)
    right = concat_ranges(right_starts, counts)
    pair_keys = mix(mix(hashes[left]) + hashes[right])
    n_between = right - left - 1
    triple_keys = mix(
        np.repeat(pair_keys, n_between) + hashes[concat_ranges(left + 1, n_between)]
    )
    keys = np.concatenate(
        (pair_keys, words.phrases.of(seeds[left], ends[right]), triple_keys)
    )
    starts = seeds[np.concatenate((left, left, np.repeat(left, n_between)))]
    return _group_positions_by_key(words, starts, keys)


def _group_positions_by_key(
    words: TokenizedTexts, starts: np.ndarray, keys: np.ndarray
) -> pa.Array:
    """Deduplicate each text's keys and collect their positions in ``places``, so a repeated key is joined only once."""
    order = np.lexsort((starts, keys, words.text_of[starts]))
    positions = words.positions(starts[order])
    keys = keys[order]
    text_indices = words.text_of[starts[order]]
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[1:] = (keys[1:] == keys[:-1]) & (text_indices[1:] == text_indices[:-1])
    offsets = np.flatnonzero(~is_duplicate)
    grouped = make_list_array(np.append(offsets, len(keys)), positions)
    entries = make_struct_array(
        seed=keys[offsets].view(np.int64),
        word=positions[offsets],
        again=is_duplicate[offsets],
        places=grouped,
    )
    return make_list_array(
        np.searchsorted(text_indices[offsets], np.arange(len(words.bounds))), entries
    )


def _select_maximal_passages(
    matches: list[tuple[Alignment, int, int]], words: TokenizedTexts, offset: int
) -> Iterator[tuple]:
    """Yield alignments not contained in another as passages. Ties go to the fewest edits, then the earliest source."""
    max_end = 0
    ranked = sorted(
        matches,
        key=lambda match: (match[0].start, -match[0].end, match[0].edits, match[1:]),
    )
    for alignment, source_id, source_word in ranked:
        if alignment.end > max_end:
            max_end = alignment.end
            n_words = alignment.end - alignment.start
            yield *words.spans(
                offset + alignment.start, n_words
            ), n_words, source_id, source_word, alignment.identity


def _find_candidate_window_starts(
    words: TokenizedTexts, is_anchor: np.ndarray, search: PassageSearchConfig
) -> np.ndarray:
    """Return the start of each window of ``min_words`` words in which every seed has an earlier occurrence."""
    _, seed_positions = _winnow_seeds(words, search)
    unanchored_cumsum = np.cumsum(np.append(0, ~is_anchor[seed_positions]))
    span = search.min_words - search.sure_words + 1
    starts = np.flatnonzero(unanchored_cumsum[span:] == unanchored_cumsum[:-span])
    return starts[words.fit(starts, search.min_words)]
