"""Exact decimal arithmetic for monetary amounts. Overflow fails the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillmark.functions.casts import strict_cast

# Decimal types for a single sale, a per-customer or per-product total, and higher-level totals.
SALE_AMOUNT_TYPE = "decimal(12,2)"
SUMMARY_AMOUNT_TYPE = "decimal(14,2)"
REPORT_AMOUNT_TYPE = "decimal(24,2)"


def net_amount() -> Column:
    """Compute quantity times unit price minus the line discount, in a type that cannot overflow."""
    return expr("quantity * unit_price - discount_amount")


def sales_amount() -> Column:
    """Return the net amount cast to the decimal type used by the enriched tables."""
    return strict_cast(net_amount(), SALE_AMOUNT_TYPE, "sales_amount")


def sum_amounts(amount: Column | str, type_name: str = REPORT_AMOUNT_TYPE) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return strict_cast(F.sum(amount), type_name, "total amount")
