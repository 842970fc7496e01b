"""Read sources from a folder that contains each as ``<table>.parquet`` or as a stored table ``<table>``.

Declaring a column as ``timestamp`` makes Spark read timezone-naive values as UTC. No cast is
involved, so time window filters are still pushed down to the Parquet scan.
"""

import re
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DataType,
    DateType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillmark.errors import SchemaError
from tillmark.functions.casts import convert_column
from tillmark.functions.logic import true_condition_names
from tillmark.sources.files import FileSystem
from tillmark.sources.names import register_table
from tillmark.sources.schemas import Source
from tillmark.sources.tables import Table


def read_with_schema(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the given schema, without validation. Type mismatches fail the scan."""
    return spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")


def read_updates(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read all of a source's updates with their ``batch_no``, enforcing the schema like :func:`read_extract`.

    Every file must contain all columns, since a missing column would be read as null and overwrite stored values.
    """
    df = _read_in_utc(spark, folder, source.updates_table)
    if len(files := df.inputFiles()) > 1:
        require_columns(spark, files, source.updates_schema.names)
    return _cast_to_schema(df, source.updates_schema, source.updates_table)


def read_extract(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read a source's Parquet extract and conform its inferred schema to the declared one.

    A missing column raises an error instead of being read as nulls. Columns with a different type
    are cast, and a value that cannot be cast fails the job.
    """
    return conform_to_schema(_read_in_utc(spark, folder, source.table), source)


def require_columns(
    spark: SparkSession, files: Sequence[str], columns: Sequence[str]
) -> None:
    """Raise SchemaError if any Parquet file, given as a URI, is missing a required column. Null values are allowed.

    The first file's schema is checked directly. The remaining files are read with and without column defaults:
    Spark applies a default only when the whole column is absent, which distinguishes missing columns from null ones.
    """
    files = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in files]
    schema = StructType(
        [
            field
            for field in spark.read.parquet(files[0]).schema
            if field.name.lower() in columns
        ]
    )
    _raise_on_missing_columns(
        files[0], set(columns) - {name.lower() for name in schema.names}
    )
    if other_files := files[1:]:
        with_defaults = StructType(
            [
                StructField(
                    c.name, c.dataType, metadata=_build_placeholder_default(c.dataType)
                )
                for c in schema
            ]
        )
        baseline, defaulted = (
            spark.read.schema(read_schema)
            .parquet(*other_files)
            .selectExpr("*", "_metadata.file_path AS _file", f"{sign} AS _sign")
            for read_schema, sign in ((schema, -1), (with_defaults, 1))
        )
        missing = true_condition_names(
            {name: expr(f"sum(if({name} IS NULL, 0, _sign)) > 0") for name in columns}
        )
        missing_by_file = (
            baseline.union(defaulted).groupBy("_file").agg(missing.alias("absent"))
        )
        if invalid_file := missing_by_file.filter("size(absent) > 0").first():
            _raise_on_missing_columns(*invalid_file)


def get_source_table(spark: SparkSession, location: str, source: Source) -> Table:
    """Return the source's stored table, which is the target of loads and upserts."""
    return Table(spark, f"{location}/{source.table}", source.key, source.description)


def read_source(spark: SparkSession, location: str, source: Source) -> DataFrame:
    """Read the stored source table if it exists, falling back to the Parquet extract."""
    table = get_source_table(spark, location, source)
    return table.read() if table.exists() else read_extract(spark, location, source)


def register_source(
    spark: SparkSession, location: str, source: Source, name: str
) -> None:
    """Register the table or extract that :func:`read_source` reads in the Spark catalog as ``name``."""
    table = get_source_table(spark, location, source)
    if table.exists():
        table.declare(name)
    else:
        schema = _read_in_utc(spark, location, source.table).schema
        path = FileSystem(spark, location).absolute(
            f"{location}/{source.table}.parquet"
        )
        register_table(spark, name, schema, path, source.description)


def conform_to_schema(df: DataFrame, source: Source) -> DataFrame:
    """Select the source's columns and cast them to their declared types. A value that cannot be cast fails the job."""
    return _cast_to_schema(df, source.schema, source.table)


def _read_in_utc(spark: SparkSession, folder: str, name: str) -> DataFrame:
    utc_schema = StructType()
    for field in spark.read.parquet(f"{folder}/{name}.parquet").schema:
        utc_schema.add(
            field.name,
            (
                TimestampType()
                if isinstance(field.dataType, TimestampNTZType)
                else field.dataType
            ),
        )
    return read_with_schema(spark, folder, name, utc_schema)


def _cast_to_schema(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    if df.schema.simpleString() == schema.simpleString():
        return df
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    _raise_on_missing_columns(
        label, [name for name in schema.names if name not in actual_types]
    )
    return df.select(
        *(
            convert_column(c.name, actual_types[c.name], c.dataType).alias(c.name)
            for c in schema
        )
    )


def _raise_on_missing_columns(label: str, missing: Collection[str]) -> None:
    if missing:
        raise SchemaError(f"{label} lacks the columns {', '.join(sorted(missing))}")


def _build_placeholder_default(data_type: DataType) -> dict[str, str]:
    value = (
        "2000-01-01"
        if isinstance(data_type, DateType | TimestampType | TimestampNTZType)
        else "0"
    )
    return {"EXISTS_DEFAULT": f"CAST('{value}' AS {data_type.simpleString()})"}
