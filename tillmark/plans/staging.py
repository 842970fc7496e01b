"""Row-level casting and cleanup of source data. Nothing is filtered, joined or truncated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillmark.sources.parquet import conform_to_schema
from tillmark.sources.schemas import CUSTOMER, PRODUCT, Source

_CLEANUP_EXPRESSIONS = {
    CUSTOMER: {
        "first_name": "trim({})",
        "last_name": "trim({})",
        "email": "lower(trim({}))",
    },
    PRODUCT: {"product_name": "trim({})", "category": "trim({})"},
}


def stage(df: DataFrame, source: Source) -> DataFrame:
    """Cast source rows to the declared schema and normalize text. A value that cannot be cast fails the job."""
    return clean(conform_to_schema(df, source), source)


def clean(df: DataFrame, source: Source) -> DataFrame:
    """Trim names and categories, and trim and lowercase email addresses. The input must already be typed."""
    templates = _CLEANUP_EXPRESSIONS.get(source)
    return (
        df.withColumns(
            {name: expr(sql.format(name)) for name, sql in templates.items()}
        )
        if templates
        else df
    )


def build_staging_sql(source: Source, table: str) -> str:
    """Build the SQL equivalent of :func:`stage` for a catalog table, using plain SQL casts."""
    casts = {
        column.name: f"cast({column.name} AS {column.dataType.simpleString()})"
        for column in source.schema
    }
    exprs = casts | {
        name: sql.format(casts[name])
        for name, sql in _CLEANUP_EXPRESSIONS.get(source, {}).items()
    }
    return f"SELECT {', '.join(f'{sql} AS {name}' for name, sql in exprs.items())} FROM {table}"
