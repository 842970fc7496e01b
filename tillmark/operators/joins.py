"""Many-to-one joins that handle data skew from hot keys or null keys.

Adaptive query execution also splits skewed join partitions, but only above a size threshold, only for some
plan shapes and only when the shuffle reports exact block sizes. Salting has none of these restrictions.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from tillmark.operators.bitmaps import (
    Bitmap,
    max_bitmap_size,
    find_duplicate_candidates,
)
from tillmark.operators.frames import from_records
from tillmark.session import once_per_item

# A hot key is split into salt buckets of at most this fraction of an average shuffle partition.
HOT_KEY_PARTITION_FRACTION = 0.25

# Approximate size of the key sample used to detect hot keys. Sampling affects only how rows are
# partitioned, not the join result.
PROFILE_BYTES = 1024 * 1024
MIN_PROFILE_FRACTION = 1e-3

# Spark compares compressed file sizes with its broadcast threshold. A bitmap is measured by its in-memory size,
# so it may be up to this multiple of the threshold.
BITMAP_ALLOWANCE = 4

# Key sets within this fraction of the broadcast threshold aren't worth the job that computes their bitmap size.
FEW_KEYS_RATIO = 1 / 16

# Ids are bucketed into ranges of 2 ** _NEIGHBOUR_BITS. Each row is compared with every id in its bucket.
_NEIGHBOUR_BITS = 4

_SLICES = "_slices"
_SALT = "_salt"
_FOUND = "_found"
_OTHER_KEY = "_other_key"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes. Does not trigger a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(rows) <= _get_broadcast_threshold(rows)


def build_key_set(rows: DataFrame, key: str) -> DataFrame:
    """Select the keys for a semi or anti join, broadcasting them if they fit and deduplicating them otherwise."""
    keys = rows.select(key)
    return broadcast(keys) if fits_broadcast(keys) else keys.distinct()


def try_build_bitmap(
    rows: DataFrame, key: str, span: int | None = None
) -> Bitmap | None:
    """Build a bitmap of the keys, or return None if they aren't integers or the bitmap can't be broadcast.

    Checking the size triggers a job, unless ``span``, the range from lowest to highest key, guarantees that it fits.
    """
    max_bytes = BITMAP_ALLOWANCE * _get_broadcast_threshold(rows)
    if max_bytes < 0 or not _is_integral_column(rows, key):
        return None
    bitmap = Bitmap(rows, key)
    span_fits = span is not None and max_bitmap_size(span) <= max_bytes
    return bitmap if span_fits or bitmap.size <= max_bytes else None


def with_keys(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is in ``others``. Shuffles them only if neither keys nor a bitmap can be broadcast."""
    bitmap = _try_build_bitmap_for_many_keys(rows, others, key)
    return (
        bitmap.select_from(rows)
        if bitmap
        else rows.join(build_key_set(others, key), key, "left_semi")
    )


def without_keys(
    rows: DataFrame, others: DataFrame, key: str, span: int | None = None
) -> DataFrame:
    """Return rows whose key is null or not in ``others``, with the same shuffle cost as :func:`with_keys`.

    ``span`` is the key range of ``others``; see :func:`try_build_bitmap`.
    """
    bitmap = _try_build_bitmap_for_many_keys(rows, others, key, span)
    return (
        bitmap.remove_from(rows)
        if bitmap
        else rows.join(build_key_set(others, key), key, "left_anti")
    )


def match_flag_column(key: str) -> str:
    """Return the name of the column in which :func:`filter_without_shuffle` flags matches on ``key``."""
    return f"{_FOUND}_{key}"


def filter_without_shuffle(
    rows: DataFrame,
    condition: Column,
    key_sets: Mapping[str, DataFrame],
    keep_flags: bool = False,
) -> DataFrame | None:
    """Return rows that satisfy ``condition`` or match any of the per-column ``key_sets``.

    Returns None if a key set can't be broadcast as a bitmap, since the rows would then need a shuffle.
    With ``keep_flags``, the result includes one :func:`match_flag_column` per key set.
    """
    flagged = rows
    for key, keys in key_sets.items():
        if not (
            _is_integral_column(rows, key) and (bitmap := try_build_bitmap(keys, key))
        ):
            return None
        flagged = bitmap.flag(flagged, match_flag_column(key))
        condition = condition | col(match_flag_column(key))
    matches = flagged.filter(condition)
    return matches if keep_flags else matches.select(*rows.columns)


def split_duplicate_keys(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame] | None:
    """Split rows into those with a known unique key and duplicate candidates, including repeated null keys.

    Returns None if the duplicate keys can't be broadcast as a bitmap, since the rows would then need a shuffle.
    """
    if not _is_integral_column(rows, key):
        return None
    # A bitmap can't represent null. Treating it as 0 adds at most two unique rows to the duplicate candidates.
    filled = rows.withColumn(_OTHER_KEY, coalesce(key, lit(0)))
    if not (
        bitmap := try_build_bitmap(
            find_duplicate_candidates(filled, _OTHER_KEY), _OTHER_KEY
        )
    ):
        return None
    return bitmap.remove_from(filled).drop(_OTHER_KEY), bitmap.select_from(filled).drop(
        _OTHER_KEY
    )


class LookupJoiner:
    """Joins lookup tables to a fact table, or any subset of it, caching the hot keys of each join column.

    ``salt_columns`` are hashed to compute the salt and should vary within a join key, as the fact id does.
    """

    def __init__(self, facts: DataFrame, *salt_columns: str):
        self._facts = facts
        self._spread_by = salt_columns
        self._hot_keys = once_per_item(self._profile)

    def left_join(self, rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
        """Left join ``rows`` to ``lookup`` on ``key``, placing the lookup columns last.

        A lookup within the broadcast threshold is broadcast. If the facts are within it, as in a micro-batch,
        the lookup is first filtered to their keys. Otherwise hot keys are salted across several tasks,
        and only the lookup rows for those keys are replicated.
        """
        if fits_broadcast(lookup):
            joined = rows.join(broadcast(lookup), key, "left")
        elif fits_broadcast(self._facts):
            joined = rows.join(
                lookup.join(build_key_set(self._facts, key), key, "left_semi"),
                key,
                "left",
            )
        else:
            joined = self._salted_join(rows, lookup, key)
        return joined.selectExpr(*dict.fromkeys((*rows.columns, *lookup.columns)))

    def hot_keys(self, key: str) -> dict[object, int]:
        """Map each key that would overload a task to the number of salt buckets it needs.

        The number of hot keys is bounded by the shuffle partition count, regardless of data size.
        """
        return self._hot_keys(key)

    def _profile(self, key: str) -> dict[object, int]:
        total_buckets = math.ceil(
            _get_shuffle_partitions(self._facts) / HOT_KEY_PARTITION_FRACTION
        )
        fraction = max(
            MIN_PROFILE_FRACTION,
            PROFILE_BYTES / max(estimate_size_bytes(self._facts.select(key)), 1),
        )
        # Unlike a random sample, a hash filter is pushed down through any upstream joins.
        sample = self._facts.filter(
            isnotnull(key)
            & (F.abs(xxhash64(key, *self._spread_by) / 2.0**63) <= fraction)
        )
        counts = sample.groupBy(key).count()
        num_buckets = ceil(
            col("count") * total_buckets / counts.select(F.sum("count")).scalar()
        )
        return dict(
            counts.select(key, num_buckets.alias(_SLICES))
            .filter(f"{_SLICES} > 1")
            .collect()
        )

    def _salted_join(self, rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
        # The optimizer would drop a constant salt from the join keys, sending all null keys to one task.
        num_buckets = lit(1)
        salted_lookup = lookup.withColumn(_SALT, explode(lit([0])))
        if hot_keys := self.hot_keys(key):
            # There are few enough hot keys to inline as literals, which avoids an extra join on the facts.
            key_type = self._facts.schema[key].dataType
            values = [lit(value).cast(key_type) for value in hot_keys]
            is_hot = col(key).isin(values)
            counts = map_from_arrays(array(*values), lit(list(hot_keys.values())))
            num_buckets = when(is_hot, counts[col(key)].cast("integer")).otherwise(1)
            records = (
                {key: value, _SALT: salt}
                for value, count in hot_keys.items()
                for salt in range(1, count)
            )
            salts = from_records(
                rows.sparkSession,
                records,
                StructType().add(key, key_type).add(_SALT, "integer"),
            )
            salted_lookup = salted_lookup.unionByName(
                lookup.filter(is_hot).join(broadcast(salts), key)
            )
        row_hash = F.hash(*self._spread_by)
        salted_rows = rows.withColumn(
            _SALT, when(isnull(key), row_hash).otherwise(pmod(row_hash, num_buckets))
        )
        if estimate_size_bytes(lookup) <= _get_broadcast_threshold(
            lookup
        ) * _get_shuffle_partitions(lookup):
            # Each lookup partition fits in a hash table, so a shuffle hash join avoids sorting the facts.
            salted_lookup = salted_lookup.hint("shuffle_hash")
        return salted_rows.join(salted_lookup, [key, _SALT], "left").drop(_SALT)


def left_join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, *salt_columns: str
) -> DataFrame:
    """Run a one-off :meth:`LookupJoiner.left_join`."""
    return LookupJoiner(facts, *salt_columns).left_join(facts, lookup, key)


def semi_join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, *salt_columns: str
) -> DataFrame:
    """Return the facts whose key is in ``lookup``. Lookup keys must be unique."""
    if bitmap := _try_build_bitmap_for_many_keys(facts, lookup, key):
        return bitmap.select_from(facts)
    flagged_keys = lookup.selectExpr(key, f"true AS {_FOUND}")
    return (
        left_join_lookup(facts, flagged_keys, key, *salt_columns)
        .filter(_FOUND)
        .drop(_FOUND)
    )


def anti_join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, *salt_columns: str
) -> DataFrame:
    """Return the facts whose key is null or not in ``lookup``. Lookup keys must be unique."""
    if bitmap := _try_build_bitmap_for_many_keys(facts, lookup, key):
        return bitmap.remove_from(facts)
    flagged_keys = lookup.selectExpr(key, f"true AS {_FOUND}")
    return (
        left_join_lookup(facts, flagged_keys, key, *salt_columns)
        .filter(isnull(_FOUND))
        .drop(_FOUND)
    )


def join_by_id(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """Outer join two large tables on their primary key.

    Rows with adjacent ids tend to be similar, so sending them to the same partition improves shuffle compression.
    """
    if fits_broadcast(right) or not (
        _is_integral_column(left, key) and _is_integral_column(right, key)
    ):
        return left.join(right, key, how)
    left_id = col(key).cast("long")
    right_id = col(_OTHER_KEY).cast("long")
    same_bucket = shiftright(left_id, _NEIGHBOUR_BITS) == shiftright(
        right_id, _NEIGHBOUR_BITS
    )
    # Compare with XOR: a plain equality would make Spark partition by the ids themselves.
    joined = left.join(
        right.withColumnRenamed(key, _OTHER_KEY),
        same_bucket & (left_id.bitwiseXOR(right_id) == 0),
        how,
    )
    return joined.withColumn(key, coalesce(key, _OTHER_KEY)).drop(_OTHER_KEY)


def _try_build_bitmap_for_many_keys(
    rows: DataFrame, others: DataFrame, key: str, span: int | None = None
) -> Bitmap | None:
    has_few_keys = estimate_size_bytes(
        others.select(key)
    ) <= FEW_KEYS_RATIO * _get_broadcast_threshold(others)
    return (
        None
        if has_few_keys or not _is_integral_column(rows, key)
        else try_build_bitmap(others, key, span)
    )


def _is_integral_column(rows: DataFrame, key: str) -> bool:
    return isinstance(rows.schema[key].dataType, IntegralType)


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    get_conf = rows.sparkSession.conf.get
    return int(
        get_conf(_INITIAL_PARTITIONS, None) or get_conf("spark.sql.shuffle.partitions")
    )
