"""Register tables and views in the Spark catalog so that other sessions and tools can query them by name.

Tables are external, so catalog operations never modify data files. As with any Parquet table, a session
that has already read one needs ``REFRESH TABLE`` to see changes published by another session.
"""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillmark.errors import SchemaError
from tillmark.functions.text import quote_sql_string
from tillmark.sources.glossary import COLUMN_DESCRIPTIONS

_OWNERSHIP_PROPERTY = "tillmark.declared"
_OWNERSHIP_CLAUSE = f"TBLPROPERTIES ('{_OWNERSHIP_PROPERTY}' = 'true')"

# A view captures its SQL configs at creation, so its casts behave the same for every reader.
_VIEW_SETTINGS = {"spark.sql.session.timeZone": "UTC", "spark.sql.ansi.enabled": "true"}


def quote_identifier(*parts: str) -> str:
    """Build a multipart identifier, quoting each part with backticks."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def register_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    description: str | None,
) -> None:
    """Register ``<schema>.<table>`` as an external Parquet table.

    An existing table is dropped and recreated only if its columns change; otherwise it stays available throughout.
    """
    comment = quote_sql_string(description or "")
    path = quote_sql_string(location)
    if _is_registered(spark, name):
        if spark.table(name).schema.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {name} SET LOCATION {path}")
            return
        spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(
        _build_column_ddl(field.name, field.dataType.simpleString()) for field in schema
    )
    _create_schema(spark, name)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet COMMENT {comment} LOCATION {path} {_OWNERSHIP_CLAUSE}"
    )


def register_view(
    spark: SparkSession,
    name: str,
    columns: tuple[str, ...],
    query: str,
    description: str,
) -> None:
    """Create or replace ``<schema>.<view>``. Its casts treat naive timestamps as UTC and fail on invalid values."""
    session = spark.newSession()
    for setting in _VIEW_SETTINGS.items():
        session.conf.set(*setting)
    if not _is_registered(session, name):
        _create_schema(session, name)
    view_spec = f"{name} ({', '.join(map(_build_column_ddl, columns))}) COMMENT {quote_sql_string(description)}"
    session.sql(f"CREATE OR REPLACE VIEW {view_spec} {_OWNERSHIP_CLAUSE} AS {query}")


def _is_registered(spark: SparkSession, name: str) -> bool:
    """Return whether the table or view exists. Raise SchemaError if it was not registered by this library."""
    if not spark.catalog.tableExists(name):
        return False
    if (_OWNERSHIP_PROPERTY, "true") not in spark.sql(
        f"SHOW TBLPROPERTIES {name}"
    ).collect():
        raise SchemaError(f"{name} is taken by a table or view that was made elsewhere")
    return True


def _build_column_ddl(name: str, type_name: str = "") -> str:
    comment = (
        f"COMMENT {quote_sql_string(COLUMN_DESCRIPTIONS[name])}"
        if name in COLUMN_DESCRIPTIONS
        else ""
    )
    return f"{quote_identifier(name)} {type_name} {comment}"


def _create_schema(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rpartition('.')[0]}")
