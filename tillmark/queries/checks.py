"""Data quality checks and output reconciliation queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmark.functions import utc
from tillmark.operators.checks import AcceptedValues, Check, Relationship, Unique
from tillmark.operators.compare import diff_profiles, diff_rows
from tillmark.operators.counting import find_failing_checks
from tillmark.operators.frames import from_records, union_with_label, union_all
from tillmark.operators.summaries import MEASURE_INPUT_COLUMNS, summary_mismatches
from tillmark.plans import audit
from tillmark.plans.catalog import (
    CUSTOMER_TRACK,
    PRODUCT_TRACK,
    CUSTOMER_PARKING,
    STAGING_VIEWS,
    Track,
)
from tillmark.plans.relations import open_relations
from tillmark.plans.suite import select_checks
from tillmark.queries.dataset import FIRST_RUN, FOLLOW_UP_RUN, Dataset
from tillmark.session import map_concurrently
from tillmark.sources.schemas import MUTABLE_SOURCES, CUSTOMER, PRODUCT, SALES, SOURCES

_CHECK_COLUMNS = ("relation_name", "column_name", "check_type")
_COMPARISON = {
    "key": SALES.key,
    "ignore": ["loaded_at"],
    "sides": ("incremental", "rebuilt"),
}


def check_suite_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks after the quarterly run, then persist and return the report."""
    dataset = Dataset(spark, data_dir)
    dataset.build_quarter()
    audit.audit(dataset.source_location, dataset.warehouse, FOLLOW_UP_RUN)
    report_df = (
        audit.results_table(dataset.warehouse)
        .read()
        .filter(col("run_time") == utc.literal(FOLLOW_UP_RUN))
    )
    return report_df.select(*_CHECK_COLUMNS, "failures", "status")


def store_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the staging views, store the violations in audit tables, and return them labeled by check."""
    dataset = Dataset(spark, data_dir)
    checks = select_checks(relations=[view.name for view in STAGING_VIEWS])
    results = audit.audit(
        dataset.initial, dataset.warehouse, FIRST_RUN, checks, keep_failures=True
    )

    def read_violations(check: Check) -> DataFrame:
        violations_df = audit.failures_table(dataset.warehouse, check).read()
        labels = (
            f"'{value}' AS {name}"
            for name, value in zip(
                _CHECK_COLUMNS, (check.relation, check.column, check.kind)
            )
        )
        return violations_df.selectExpr(
            *labels, f"cast({violations_df.columns[0]} AS string) AS offender"
        )

    failed_checks = [result.check for result in results if result.status != audit.PASS]
    empty_df = from_records(
        spark, [], ", ".join(f"{name} string" for name in (*_CHECK_COLUMNS, "offender"))
    )
    return union_all(
        [empty_df, *map_concurrently(spark, read_violations, failed_checks)]
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the five sources, scanning each source once."""
    snapshot = Dataset(spark, data_dir).initial
    null_counts = {
        source.table: snapshot.raw(source)
        .selectExpr(
            "count(*) AS row_count",
            *(f"count_if({name} IS NULL) AS {name}" for name in source.columns),
        )
        .unpivot("row_count", None, "column_name", "failures")
        for source in SOURCES
    }
    status_expr = f"if(failures = 0, '{audit.PASS}', '{audit.FAIL}') AS status"
    return union_with_label(null_counts, "table_name").selectExpr(
        "table_name", "column_name", "row_count", "failures", status_expr
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs and business keys in the sources and their update batches."""
    dataset = Dataset(spark, data_dir)
    tables = {source.table: dataset.initial.raw(source) for source in SOURCES}
    tables |= {
        source.updates_table: dataset.updates(source) for source in MUTABLE_SOURCES
    }
    checks = find_failing_checks(
        spark, [Unique(source.table, source.key) for source in SOURCES], tables.get
    )
    checks += [Unique(source.updates_table, source.key) for source in MUTABLE_SOURCES]
    checks += [
        Unique(CUSTOMER.table, "customer_code"),
        Unique(PRODUCT.table, "product_code"),
    ]
    return union_all(
        check.violations(tables.get).selectExpr(
            f"'{check.relation}' AS table_name",
            f"'{check.column}' AS column_name",
            f"cast({check.column} AS string) AS repeated_value",
            "row_count",
        )
        for check in checks
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referential integrity violations across all declared relationships after the quarterly run."""
    dataset = Dataset(spark, data_dir)
    dataset.build_quarter()
    relations = open_relations(dataset.source_location, dataset.warehouse)

    def find_orphan_rows(check: Relationship) -> DataFrame:
        violations_df = check.violations(relations)
        return violations_df.selectExpr(
            f"'{check.relation}' AS relation_name",
            f"'{check.column}' AS column_name",
            f"{violations_df.columns[0]} AS row_id",
            f"{check.column} AS missing_value",
        )

    failed_checks = find_failing_checks(
        spark, select_checks(kinds=[Relationship.kind]), relations
    )
    empty_df = from_records(
        spark,
        [],
        "relation_name string, column_name string, row_id bigint, missing_value bigint",
    )
    return union_all(
        [empty_df, *map_concurrently(spark, find_orphan_rows, failed_checks)]
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in the inherited parking table that fail its accepted-values checks."""
    parking_df = Dataset(spark, data_dir).inherited_parking()
    checks = select_checks(
        kinds=[AcceptedValues.kind], relations=[CUSTOMER_PARKING.name]
    )
    return union_with_label(
        {check.column: check.bad_values(lambda _: parking_df) for check in checks},
        "column_name",
    )


def check_sales_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that violate a business rule, with one flag per rule."""
    return _find_rule_violations(
        "sale_rules", Dataset(spark, data_dir).initial.staged(SALES)
    )


def check_parking_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inherited parking rows whose status flag and timestamps are inconsistent, with one flag per rule."""
    return _find_rule_violations(
        "customer_parking_state", Dataset(spark, data_dir).inherited_parking()
    )


def check_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose totals would be stale without a summary rebuild after the quarterly merge."""
    return _find_stale_summary_rows(Dataset(spark, data_dir), CUSTOMER_TRACK)


def check_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose totals would be stale without a summary rebuild after the quarterly merge."""
    return _find_stale_summary_rows(Dataset(spark, data_dir), PRODUCT_TRACK)


def compare_output_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts, sums and null counts of the merged customer sales against a full rebuild."""
    dataset = Dataset(spark, data_dir)
    merged_df = dataset.merged_sales(CUSTOMER_TRACK)
    rebuilt_df = dataset.rebuilt_sales(CUSTOMER_TRACK)
    return diff_profiles(
        merged_df, rebuilt_df, sums=["quantity", "sales_amount"], **_COMPARISON
    )


def compare_output_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and columns that differ between the merged customer sales and a full rebuild."""
    dataset = Dataset(spark, data_dir)
    return diff_rows(
        dataset.merged_sales(CUSTOMER_TRACK),
        dataset.rebuilt_sales(CUSTOMER_TRACK),
        **_COMPARISON,
    )


def _find_rule_violations(check_name: str, rows: DataFrame) -> DataFrame:
    (check,) = select_checks(names=[check_name])
    return check.violations(lambda _: rows).select(SALES.key, *check.conditions)


def _find_stale_summary_rows(dataset: Dataset, track: Track) -> DataFrame:
    key = track.lookup.key
    return summary_mismatches(
        dataset.first_summary(track),
        dataset.merged_sales(track, (key, *MEASURE_INPUT_COLUMNS)),
        key,
    )
