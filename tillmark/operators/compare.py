"""Reconcile two DataFrames that are expected to contain the same rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, isnull, struct, when
from pyspark.sql.types import IntegralType

from tillmark.functions import money
from tillmark.functions.id_blocks import bit_mask_sql, block_index_sql
from tillmark.operators.frames import group_by_frame, union_with_label, union_all
from tillmark.operators.joins import join_by_id, with_keys

SIDES = ("left", "right")


def diff_rows(
    left: DataFrame,
    right: DataFrame,
    key: str,
    ignore: Sequence[str] = (),
    sides: tuple[str, str] = SIDES,
) -> DataFrame:
    """Return one row per key that is missing from one side or differs in a column not listed in ``ignore``.

    ``difference`` is ``only_<side>`` or ``changed``. For changed rows, ``changed_columns`` lists the differing
    columns in the order of ``left``. Comparisons are null-safe.
    """
    value_columns = [
        name for name in left.columns if name != key and name not in ignore
    ]

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, struct(*value_columns).alias(name))

    changed_columns = concat_ws(
        ",",
        *(
            when(expr(f"NOT _a.`{name}` <=> _b.`{name}`"), name)
            for name in value_columns
        ),
    )
    difference = (
        when(isnull("_b"), f"only_{sides[0]}")
        .when(isnull("_a"), f"only_{sides[1]}")
        .when(~col("_a").eqNullSafe(col("_b")), "changed")
    )
    return (
        join_by_id(pack_values(left, "_a"), pack_values(right, "_b"), key, "full")
        .withColumn("difference", difference)
        .filter("difference IS NOT NULL")
        .select(
            key,
            "difference",
            when(col("difference") == "changed", changed_columns).alias(
                "changed_columns"
            ),
        )
    )


def profile(
    df: DataFrame, key: str, sums: Sequence[str] = (), ignore: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, distinct key count, ``sums`` and per-column null counts as ``metric``/``value`` rows.

    Only the keys are shuffled, as bitmap blocks if they are integers. The other metrics are aggregated within each
    task in a separate scan, since rows produced by a join rarely share a block with other rows in the same task.
    """
    quoted_key = f"`{key}`"
    is_integral = isinstance(df.schema[key].dataType, IntegralType)
    block, bit = (
        (block_index_sql(quoted_key), bit_mask_sql(quoted_key))
        if is_integral
        else (quoted_key, f"int({quoted_key} IS NOT NULL)")
    )
    blocks_df = df.groupBy(expr(block)).agg(expr(f"bit_count(bit_or({bit})) AS _keys"))
    additive_metrics = {
        "row_count": "count(*)",
        **{f"sum_{name}": f"sum(`{name}`)" for name in sums},
        **{
            f"nulls_{name}": f"count_if(`{name}` IS NULL)"
            for name in df.columns
            if name not in ignore
        },
    }

    def compute_metrics(input_df: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
        exprs = (
            f"cast(coalesce({sql}, 0) AS {money.REPORT_AMOUNT_TYPE}) AS `{name}`"
            for name, sql in metrics.items()
        )
        return input_df.selectExpr(*exprs).unpivot([], None, "metric", "value")

    return compute_metrics(df, additive_metrics).unionByName(
        compute_metrics(blocks_df, {"distinct_keys": "sum(_keys)"})
    )


def diff_profiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    sums: Sequence[str] = (),
    ignore: Sequence[str] = (),
    sides: tuple[str, str] = SIDES,
) -> DataFrame:
    """Compare each :func:`profile` metric, returning a ``<side>_value`` column per side and an ``is_equal`` flag."""
    profiles_df = union_with_label(
        {
            side: profile(df, key, sums, ignore)
            for side, df in zip(sides, (left, right))
        },
        "side",
    )
    values = [
        F.max(when(col("side") == side, col("value"))).alias(f"{side}_value")
        for side in sides
    ]
    is_equal = col(f"{sides[0]}_value").eqNullSafe(col(f"{sides[1]}_value"))
    return profiles_df.groupBy("metric").agg(*values).withColumn("is_equal", is_equal)


def count_id_overlaps(
    pairs: Mapping[str, tuple[DataFrame, DataFrame]], label_column: str
) -> DataFrame:
    """Count the ids that are ``only_left``, ``in_both`` and ``only_right`` for each named pair of DataFrames.

    The first column of each DataFrame must be an integer id.
    """

    def to_id_blocks(df: DataFrame, side: str) -> DataFrame:
        return df.selectExpr(
            f"{block_index_sql(df.columns[0])} AS block",
            f"{bit_mask_sql(df.columns[0])} AS {side}",
        )

    blocks_by_pair = {
        name: union_all(map(to_id_blocks, pair, "ab"), fill_missing=True)
        for name, pair in pairs.items()
    }
    return (
        group_by_frame(blocks_by_pair, label_column, "block")
        .agg(expr("coalesce(bit_or(a), 0) AS a"), expr("coalesce(bit_or(b), 0) AS b"))
        .groupBy(label_column)
        .agg(
            expr("sum(bit_count(a & ~b)) AS only_left"),
            expr("sum(bit_count(a & b)) AS in_both"),
            expr("sum(bit_count(b & ~a)) AS only_right"),
        )
    )


def classify_merge_outcomes(
    upserted_df: DataFrame, before_df: DataFrame, key: str, ignore: Sequence[str] = ()
) -> DataFrame:
    """Label each row written by a merge with an ``outcome``: ``inserted``, ``corrected`` or ``unchanged``."""
    values = struct(*(name for name in upserted_df.columns if name not in ignore))
    outcome = (
        when(isnull("_before"), "inserted")
        .when(col("_before").eqNullSafe(values), "unchanged")
        .otherwise("corrected")
    )
    replaced_df = with_keys(before_df, upserted_df, key).select(
        key, values.alias("_before")
    )
    return join_by_id(upserted_df, replaced_df, key, "left").select(
        *upserted_df.columns, outcome.alias("outcome")
    )
