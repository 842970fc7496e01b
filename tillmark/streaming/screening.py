"""Row-level validation of streaming sales, with a quarantine table for invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull
from pyspark.sql.streaming import StreamingQuery

from tillmark.functions.logic import any_of, is_true, true_condition_names
from tillmark.plans.suite import SALE_RULES
from tillmark.session import run_concurrently
from tillmark.sources.schemas import BATCH_COLUMN, SALES
from tillmark.sources.tables import MicroBatchId, Table
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming.runner import LAYER, tag_for_column_validation, start


def get_passed_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        LAYER,
        "screened_sales",
        description="Delivered sales that passed all row checks.",
    )


def get_quarantine_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        LAYER,
        "quarantined_sales",
        description="Delivered sales and the row checks they failed.",
    )


def validate_sales(
    updates_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append valid rows to the passed table, and quarantine the rest with their ``null_columns`` and ``broken_rules``.

    A file that is missing an entire column fails the stream, and is processed once it has been fixed.
    """
    passed_table = get_passed_table(warehouse)
    quarantine_table = get_quarantine_table(warehouse)
    null_checks = {name: isnull(name) for name in SALES.columns}
    rule_checks = {name: expr(condition) for name, condition in SALE_RULES.items()}
    is_invalid = is_true(any_of([*null_checks.values(), *rule_checks.values()]))
    error_columns = {
        "null_columns": true_condition_names(null_checks),
        "broken_rules": true_condition_names(rule_checks),
    }

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        valid_df = batch_df.filter(~is_invalid)
        invalid_df = (
            batch_df.filter(is_invalid).withColumns(error_columns).hint("rebalance")
        )
        run_concurrently(
            warehouse.spark,
            lambda: passed_table.append(valid_df, batch_id),
            lambda: quarantine_table.append(invalid_df, batch_id),
        )

    return start(
        "screen_sales",
        tag_for_column_validation(updates_df, SALES),
        warehouse,
        process_batch,
        trigger_interval,
    )


def summarize_validation(warehouse: Warehouse) -> DataFrame:
    """Count the stored passed and quarantined rows per delivery. ``status`` is PASS if nothing was quarantined."""
    passed_df = (
        get_passed_table(warehouse)
        .read()
        .selectExpr(BATCH_COLUMN, "false AS has_nulls", "false AS breaks_rules")
    )
    quarantined_df = (
        get_quarantine_table(warehouse)
        .read()
        .selectExpr(
            BATCH_COLUMN,
            "size(null_columns) > 0 AS has_nulls",
            "size(broken_rules) > 0 AS breaks_rules",
        )
    )
    return (
        passed_df.unionByName(quarantined_df)
        .groupBy(BATCH_COLUMN)
        .agg(
            expr("count(*) AS rows_read"),
            expr("count_if(has_nulls) AS rows_with_nulls"),
            expr("count_if(breaks_rules) AS rows_breaking_rules"),
            expr("count_if(has_nulls OR breaks_rules) AS rows_quarantined"),
        )
        .selectExpr(
            "*",
            "rows_read - rows_quarantined AS rows_passed",
            "if(rows_quarantined = 0, 'PASS', 'FAIL') AS status",
        )
    )
