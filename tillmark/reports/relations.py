"""Column metadata and freshness reports for published views and tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.catalog import Table as CatalogEntry

from tillmark.functions import money
from tillmark.operators.frames import group_by_frame
from tillmark.session import map_concurrently
from tillmark.sources.names import quote_identifier
from tillmark.sources.schemas import UPDATED_AT_COLUMN

COLUMN_METADATA_SCHEMA = (
    "schema_name string, relation_name string, relation_type string, column_name string, column_no int, "
    "data_type string, row_count bigint, null_count bigint, description string"
)


def describe_schemas(spark: SparkSession, schemas: Iterable[str]) -> list[dict]:
    """Return a ``COLUMN_METADATA_SCHEMA`` record for each column of every catalog relation in the given schemas."""

    def describe_relation(entry: CatalogEntry) -> list[dict]:
        df = spark.table(quote_identifier(*entry.namespace, entry.name))
        row_count, *non_null_counts = df.select(
            F.count("*"), *map(F.count, df.columns)
        ).first()
        relation_metadata = {
            "schema_name": entry.database,
            "relation_name": entry.name,
            "relation_type": "view" if entry.tableType == "VIEW" else "table",
            "row_count": row_count,
            "description": entry.description,
        }
        return [
            relation_metadata
            | {
                "column_name": name,
                "column_no": position,
                "data_type": dtype,
                "null_count": row_count - count,
            }
            for position, ((name, dtype), count) in enumerate(
                zip(df.dtypes, non_null_counts), start=1
            )
        ]

    entries = [
        entry
        for schema in schemas
        for entry in spark.catalog.listTables(schema)
        if not entry.isTemporary
    ]
    return [
        metadata
        for columns in map_concurrently(spark, describe_relation, entries)
        for metadata in columns
    ]


def compute_freshness(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return each model's ``row_count``, ``newest_stamp`` and ``total_amount`` (null without a net amount column)."""

    def select_metric_inputs(df: DataFrame) -> DataFrame:
        timestamp_col = (
            UPDATED_AT_COLUMN if UPDATED_AT_COLUMN in df.columns else "updated_at"
        )
        amount_expr = next(
            (
                name
                for name in ("sales_amount", "total_sales_amount")
                if name in df.columns
            ),
            "NULL",
        )
        return df.selectExpr(
            "1 AS one",
            f"{timestamp_col} AS stamp",
            f"cast({amount_expr} AS {money.SUMMARY_AMOUNT_TYPE}) AS amount",
        )

    return group_by_frame(
        {name: select_metric_inputs(df) for name, df in models.items()}, "relation_name"
    ).agg(
        F.count("one").alias("row_count"),
        F.max("stamp").alias("newest_stamp"),
        money.sum_amounts("amount").alias("total_amount"),
    )
