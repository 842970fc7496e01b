"""SimHash near-duplicate detection using a grid-based range join on per-segment bit counts.

Each fingerprint is split into 32 two-bit segments, and the popcount of each segment is one coordinate of a point.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints.

Points within Manhattan distance ``d`` differ on at most ``d`` axes. The axes are partitioned into ``d + k`` bands, and
each combination of ``k`` bands defines a grid with unit cells along those axes, so such points share a cell in at
least one grid. Within a cell, a sweep over the coordinate sum generates candidate pairs, which are pruned by Manhattan
distance and verified by Hamming distance. Each task emits only a spanning forest of the resulting edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillmark.llm.batches import (
    batch_udf,
    map_batches,
    offsets_to_parent_indices,
    iter_slices,
)
from tillmark.llm.columns import nest_row, other_columns_as_strings, unnest_row
from tillmark.llm.crowds import find_hot_keys
from tillmark.operators.components import find_connected_components
from tillmark.operators.joins import left_join_lookup
from tillmark.sources.scratch import Scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Three bands per grid give 20 grids, in which unrelated points share a cell with probability about 1 in 6 million.
# Five give 56 grids with cells 50 times finer, which is worthwhile above roughly 10 billion fingerprints.
GRID_BANDS = 3

# Larger cells are split into slices of about this many points, and each pair of slices is searched independently.
MAX_POINTS_PER_SLICE = 1024

_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 of
    more than half of the shingles, counting duplicates. A text shorter than ``shingle_words`` is a single shingle.
    Null texts and texts with no words return 0.
    """
    text_bytes = (
        (col(text) if isinstance(text, str) else text).cast("string").cast("binary")
    )
    return batch_udf(partial(_compute_fingerprints, shingle_words), "bigint")(
        text_bytes
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    grid_bands: int = GRID_BANDS,
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts have
    fingerprint 0 and are matched like any other. Duplicate rows get identical results. Rows with a null id are
    grouped as usual, but ignored when choosing the ``component_id``.
    """
    fingerprints_df = documents.select(
        col(id_column).alias("id"),
        simhash(text_column, shingle_words).alias("fingerprint"),
    )
    groups_df = group_fingerprints(fingerprints_df, max_distance, grid_bands)
    return groups_df.select(col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    grid_bands: int = GRID_BANDS,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, choosing the lowest id (nulls last).

    Ties between rows with the same id and text are broken by the remaining columns. Hot keys are deduplicated before
    the shuffle, so no single task receives all of their rows.
    """
    id_is_null = isnull(id_column).alias("unnamed")
    doc_id = col(id_column).alias("id")
    # A single string key lets the join and the window share a shuffle, even when ids are null.
    join_key = concat_ws(":", xxhash64(text_column), id_is_null, doc_id).alias("key")
    sort_key = struct(id_is_null, doc_id, join_key).alias("id")
    fingerprints_df = documents.select(
        sort_key, simhash(text_column, shingle_words).alias("fingerprint")
    )
    components_df = _with_roots(
        fingerprints_df, max_distance, grid_bands, MAX_POINTS_PER_SLICE
    )
    canonical_keys_df = (
        components_df.groupBy("root")
        .agg(F.min("id").alias("first"))
        .select("first.key")
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(
            *other_columns_as_strings(documents, text_column)
        )
    )

    def deduplicate_by_key(df: DataFrame) -> DataFrame:
        return df.withColumn("copy", row_number).filter("copy = 1").drop("copy")

    candidates_df = nest_row(documents, key=join_key)
    if hot_keys := find_hot_keys(components_df.select("id.key"), components_df.count()):
        # Deduplicate hot keys before the join, where Spark applies the window limit in each task before shuffling.
        is_hot_key = col("key").isin(hot_keys)
        candidates_df = candidates_df.filter(~is_hot_key).union(
            deduplicate_by_key(candidates_df.filter(is_hot_key))
        )
    return unnest_row(
        deduplicate_by_key(candidates_df.join(canonical_keys_df, "key", "left_semi"))
    )


def group_fingerprints(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    grid_bands: int = GRID_BANDS,
    slice_points: int = MAX_POINTS_PER_SLICE,
) -> DataFrame:
    """Add ``component_id`` to rows of ``id`` and ``fingerprint``. The last two parameters only affect performance."""
    components_df = _with_roots(
        df.select("id", "fingerprint"), max_distance, grid_bands, slice_points
    )
    component_ids_df = components_df.groupBy("root").agg(
        F.min("id").alias("component_id")
    )
    return left_join_lookup(components_df, component_ids_df, "root", "id").drop("root")


def _with_roots(
    df: DataFrame, max_distance: int, grid_bands: int, slice_points: int
) -> DataFrame:
    """Add ``root``, the minimum fingerprint in each row's component. Only distinct fingerprints are searched."""
    if max_distance < 0 or grid_bands < 1 or max_distance + grid_bands > _SEGMENTS:
        raise ValueError(
            f"max_distance and grid_bands must make between 1 and {_SEGMENTS} bands"
        )
    spark = df.sparkSession
    with Scratch(spark, "simhash-links") as scratch:
        df = scratch.save(df)
        # Repartition for parallelism: many fingerprints fit in a few files, and each explodes to one row per grid.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        distinct_df = scratch.save(
            df.select("fingerprint").dropna().distinct()
        ).repartition(num_partitions, "fingerprint")
        tiles_df = _split_into_tiles(
            _assign_grid_cells(distinct_df, max_distance, grid_bands),
            slice_points,
            scratch,
        )
        edges_df = map_batches(
            tiles_df,
            partial(_link_tiles, max_distance),
            "node bigint, neighbour bigint",
        )
        roots_df = find_connected_components(edges_df, scratch).withColumnRenamed(
            "node", "fingerprint"
        )
        components_df = left_join_lookup(df, roots_df, "fingerprint", "id")
        return Scratch(spark, "simhash").save(
            components_df.withColumn("root", coalesce("root", "fingerprint"))
        )


def _encode_segment_counts(fingerprint: Column) -> Column:
    """Encode each segment's popcount in unary (00, 01, 11), so that Manhattan distance is the popcount of an XOR."""
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def _assign_grid_cells(
    fingerprints_df: DataFrame, max_distance: int, grid_bands: int
) -> DataFrame:
    """Assign each fingerprint a ``cell`` in every grid. Hash collisions only cause cells to be searched together."""
    band_count = max_distance + grid_bands
    band_masks = [
        sum(0b11 << 2 * axis for axis in range(band, _SEGMENTS, band_count))
        for band in range(band_count)
    ]
    grid_masks = np.array(
        [sum(masks) for masks in combinations(band_masks, grid_bands)], np.uint64
    ).view(np.int64)
    axes = explode(array(*(lit(mask).cast("bigint") for mask in grid_masks.tolist())))
    cell = xxhash64(
        "axes", _encode_segment_counts(col("fingerprint")).bitwiseAND(col("axes"))
    )
    return fingerprints_df.withColumn("axes", axes).select(
        "fingerprint", cell.alias("cell")
    )


def _split_into_tiles(
    cells_df: DataFrame, slice_points: int, scratch: Scratch
) -> DataFrame:
    """Split cells into tiles of bounded size, such that every pair of points in a cell shares at least one tile."""
    slice_counts_df = cells_df.groupBy("cell").agg(
        ceil(count("*") / slice_points).cast("int").alias("slices")
    )
    joined_df = left_join_lookup(
        cells_df,
        scratch.save(slice_counts_df.filter("slices > 1")),
        "cell",
        "fingerprint",
    ).fillna(1, "slices")
    own_slice_sql = "pmod(hash(fingerprint), slices) AS own"
    other_slice_sql = "explode(sequence(0, slices - 1)) AS other"
    slice_pairs_df = joined_df.selectExpr("*", own_slice_sql, other_slice_sql)
    tile_id = xxhash64("cell", least("own", "other"), greatest("own", "other"))
    # Most cells contain a single point, so map-side aggregation would not reduce the shuffle.
    partitioned_df = slice_pairs_df.select(
        tile_id.alias("tile"), "fingerprint"
    ).repartition("tile")
    tiles_df = partitioned_df.groupBy("tile").agg(
        collect_list("fingerprint").alias("fingerprints")
    )
    points = transform("fingerprints", _encode_segment_counts).alias("points")
    return tiles_df.filter("size(fingerprints) > 1").select("fingerprints", points)


def _link_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["points"]):
            tile_indices = offsets_to_parent_indices(
                batch["points"][row_slice].offsets.to_numpy()
            )
            fingerprints, points = (
                column[row_slice].flatten().to_numpy().view(np.uint64)
                for column in batch.columns
            )
            nodes, node_indices = np.unique(
                fingerprints.view(np.int64), return_inverse=True
            )
            roots = np.arange(len(nodes))
            for left, right in _find_pairs_in_range(points, tile_indices, max_distance):
                is_match = (
                    np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                    <= max_distance
                )
                roots = _union_components(
                    roots, node_indices[left[is_match]], node_indices[right[is_match]]
                )
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"node": nodes[is_non_root], "neighbour": nodes[roots[is_non_root]]}
            )


def _find_pairs_in_range(
    points: np.ndarray, tile_indices: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-tile index pairs within Manhattan distance ``max_distance``, at most one per left point per batch."""
    sort_keys = tile_indices * 4 * _SEGMENTS + np.bitwise_count(points)
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    points = points[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")
    left, offset = np.arange(len(points)), 1
    while len(left := left[left + offset < window_ends[left]]):
        matches = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
        ]
        yield order[matches], order[matches + offset]
        offset += 1


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along the edges from ``left`` to ``right``, and return each node's minimum connected node."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[int]:
    return [
        _compute_fingerprint((text or b"").lower().split(), shingle_words)
        for text in texts.to_pylist()
    ]


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()
