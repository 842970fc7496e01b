"""Lifetime totals of enriched sales, and their reconciliation with a stored summary."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnull, struct, when
from pyspark.sql.types import BooleanType, NumericType

from tillmark.functions import money
from tillmark.functions.id_blocks import bit_mask_sql, block_index_sql
from tillmark.functions.logic import any_of

MEASURE_COLUMNS = (
    "total_orders",
    "total_quantity",
    "total_sales_amount",
    "first_sale_date",
    "last_sale_date",
)

# The enriched sales columns needed to compute the measures.
MEASURE_INPUT_COLUMNS = ("sales_id", "sales_date", "quantity", "sales_amount")


def build_measures(
    amount_type: str = money.SUMMARY_AMOUNT_TYPE, ids_may_repeat: bool = False
) -> list[Column]:
    """Build the aggregate expressions for ``MEASURE_COLUMNS``. An order is a distinct ``sales_id``.

    When ids are known to be unique, a plain count gives the order total using map-side partial aggregation.
    Only input that may contain duplicate ids needs the distinct count, which shuffles every sale.
    """
    order_count = count_distinct("sales_id") if ids_may_repeat else count("sales_id")
    return [
        order_count.alias("total_orders"),
        F.sum("quantity").alias("total_quantity"),
        money.sum_amounts("sales_amount", amount_type).alias("total_sales_amount"),
        F.min("sales_date").alias("first_sale_date"),
        F.max("sales_date").alias("last_sale_date"),
    ]


def summarize(
    sales: DataFrame,
    key: str,
    attributes: Sequence[str] = (),
    ids_may_repeat: bool = False,
) -> DataFrame:
    """Aggregate sales into one row of measures per key.

    Rows merged at different times can have conflicting attribute values; the maximum non-null value is reported.
    A string max forces a sort aggregate, so in that case sales are first hash-aggregated by key and attributes.
    """
    attribute_aggs = [F.max(name).alias(name) for name in attributes]
    supports_hash_agg = all(
        isinstance(sales.schema[name].dataType, BooleanType | NumericType)
        for name in attributes
    )
    if ids_may_repeat or supports_hash_agg:
        return sales.groupBy(key).agg(
            *attribute_aggs, *build_measures(ids_may_repeat=ids_may_repeat)
        )
    partial_aggs = sales.groupBy(key, *attributes).agg(
        *build_measures(money.REPORT_AMOUNT_TYPE)
    )
    return partial_aggs.groupBy(key).agg(
        *attribute_aggs,
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_quantity").alias("total_quantity"),
        money.sum_amounts("total_sales_amount", money.SUMMARY_AMOUNT_TYPE).alias(
            "total_sales_amount"
        ),
        F.min("first_sale_date").alias("first_sale_date"),
        F.max("last_sale_date").alias("last_sale_date"),
    )


def has_duplicate_sales(sales: DataFrame, unique_columns: Collection[str] = ()) -> bool:
    """Return whether any ``sales_id`` is duplicated. Shuffles one row per id block rather than one per sale.

    ``unique_columns`` are already known to be unique in ``sales`` and are not checked again.
    """
    if "sales_id" in unique_columns:
        return False
    has_duplicates = expr(
        f"count(sales_id) > bit_count(bit_or({bit_mask_sql('sales_id')})) AS is_repeated"
    )
    return (
        sales.groupBy(expr(block_index_sql("sales_id")))
        .agg(has_duplicates)
        .filter("is_repeated")
        .count()
        > 0
    )


def summary_mismatches(
    summary: DataFrame, sales: DataFrame, key: str, unique_columns: Collection[str] = ()
) -> DataFrame:
    """Return the keys for which ``summary`` differs from a fresh aggregation of ``sales``.

    ``problem`` is ``not_in_summary``, ``no_sales`` or ``differs``. A measure that is null on either
    side is not a mismatch; the not-null checks report those. A duplicated sale counts as one order.
    ``unique_columns`` refers to columns of ``sales``; see :func:`has_duplicate_sales`.
    """

    def pack_measures(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, struct(*MEASURE_COLUMNS).alias(name))

    expected = summarize(
        sales, key, ids_may_repeat=has_duplicate_sales(sales, unique_columns)
    )
    joined = pack_measures(summary, "actual").join(
        pack_measures(expected, "expected"), key, "full"
    )
    problem = (
        when(isnull("actual"), "not_in_summary")
        .when(isnull("expected"), "no_sales")
        .when(
            any_of(f"actual.{name} <> expected.{name}" for name in MEASURE_COLUMNS),
            "differs",
        )
    )
    return joined.select(
        key,
        problem.alias("problem"),
        col("actual.total_sales_amount").alias("actual_amount"),
        col("expected.total_sales_amount").alias("expected_amount"),
    ).filter("problem IS NOT NULL")
