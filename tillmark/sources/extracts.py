"""Ingest CSV extracts, laid out as ``<folder>/<source name>/<file>``, into typed raw tables.

A source's folder may have subfolders, and may use a Hive-style partition name: ``source_name=sales``.

Files are UTF-8, start with a header, and contain one row per line with fields in the source's column order.
Fields may be double-quoted, with inner quotes doubled; an empty field is null. Lines with the wrong
number of fields, or with a field that cannot be parsed as its type, go to the source's quarantine table.
A folder is rejected if it contains data in hidden files that Spark would ignore, such as ``_b.csv``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_csv,
    instr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillmark.errors import TillmarkError
from tillmark.functions.fields import parse_field
from tillmark.operators.frames import persisted, union_all
from tillmark.operators.joins import build_key_set
from tillmark.session import map_concurrently
from tillmark.sources.files import FileSystem
from tillmark.sources.schemas import MUTABLE_SOURCES, Source
from tillmark.sources.scratch import Scratch
from tillmark.sources.tables import MicroBatchId, Table
from tillmark.sources.warehouse import Warehouse

LAYER = "raw"

_QUARANTINE_COLUMNS = ("source_name", "file_name", "line_text", "problem")


def raw_table(warehouse: Warehouse, source: Source) -> Table:
    return warehouse.table(
        LAYER,
        source.table,
        description=f"Well-formed {source.name} lines and their files.",
    )


def quarantine_table(warehouse: Warehouse, source: Source | None) -> Table:
    """Return the table for a source's malformed lines, or for lines from unknown sources if ``source`` is None."""
    name = source.name if source else "unknown_source"
    return warehouse.table(
        LAYER,
        f"{name}_quarantine",
        description="Lines that could not be loaded, as they came.",
    )


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read each line as ``source_name``, ``file_name``, ``line_text`` and ``in_first_split`` (of its file)."""
    lines = reader.text(folder, recursiveFileLookup=True)
    in_first_split = expr("_metadata.file_block_start = 0 AS in_first_split")
    return lines.select(
        *_parse_source_and_file_name(lines, folder),
        col("value").alias("line_text"),
        in_first_split,
    )


def mark_skipped_lines(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``is_skipped`` to the output of :func:`read_lines`, flagging blank lines and each file's first line.

    Spark's CSV reader treats the first non-blank line as the header, which could drop a data row.
    Tasks read each split in order, so increasing row IDs identify the actual first lines. The IDs are materialized
    because Spark may split the files differently after the cluster loses or gains an executor.
    """
    numbered = scratch.save(lines.withColumn("_line", monotonically_increasing_id()))
    headers = (
        numbered.filter("in_first_split")
        .groupBy("source_name", "file_name")
        .agg(F.min("_line").alias("_line"))
    )
    header_flags = build_key_set(scratch.save(headers), "_line").withColumn(
        "_is_header", lit(True)
    )
    is_skipped = isnotnull("_is_header") | ~col("line_text").rlike(r"[^\x00-\x20]")
    return numbered.join(header_flags, "_line", "left").select(
        *lines.columns[:3], is_skipped.alias("is_skipped")
    )


def parse_lines(lines: DataFrame, source: Source) -> DataFrame:
    """Parse the source's lines into typed columns, adding a ``problem`` column that is null for valid lines."""
    string_schema = ", ".join(
        f"{name} string" for name in (*source.columns, "miscounted")
    )
    fields = from_csv(
        "line_text",
        string_schema,
        {"escape": '"', "columnNameOfCorruptRecord": "miscounted"},
    )
    typed = (
        lines.filter(col("source_name") == source.name)
        .withColumn("fields", fields)
        .withColumns(
            {
                c.name: parse_field(col(f"fields.{c.name}"), c.dataType)
                for c in source.schema
            }
        )
    )
    type_checks = " ".join(
        f"WHEN {c} IS NULL AND fields.{c} IS NOT NULL THEN 'bad {c}'"
        for c in source.columns
    )
    problem = expr(
        f"CASE WHEN fields.miscounted IS NOT NULL THEN 'wrong number of fields' {type_checks} END"
    )
    rejected_text = when(isnotnull("problem"), col("line_text"))
    return (
        typed.withColumn("problem", problem)
        .withColumn("line_text", rejected_text)
        .drop("fields")
    )


def create_tables(lines: DataFrame, source: Source, warehouse: Warehouse) -> None:
    """Create the tables that :func:`load_lines` writes, so that they can be read before the first file lands."""
    for table, df in _split_raw_and_quarantine(
        parse_lines(lines, source), source, warehouse
    ):
        table.create(df.schema)


def load_lines(
    lines: DataFrame,
    source: Source,
    warehouse: Warehouse,
    batch_id: MicroBatchId | None = None,
) -> None:
    """Parse the output of :func:`mark_skipped_lines` and write it to the raw and quarantine tables.

    Overwrites both tables, or appends a streaming micro-batch if ``batch_id`` is given.
    """

    def write_table(output: tuple[Table, DataFrame]) -> None:
        table, df = output
        if batch_id is None:
            table.replace(df)
        else:
            table.append(df, batch_id)

    with persisted(parse_lines(lines.filter("NOT is_skipped"), source)) as parsed:
        map_concurrently(
            warehouse.spark,
            write_table,
            _split_raw_and_quarantine(parsed, source, warehouse),
        )


def ingest_source(folder: str, source: Source, warehouse: Warehouse) -> DataFrame:
    """Fully refresh a source's raw table from its files in the folder, and return the table's contents."""
    lines = _read_folder(warehouse.spark, folder).filter(
        col("source_name") == source.name
    )
    with Scratch(warehouse.spark, "headers") as scratch:
        load_lines(mark_skipped_lines(lines, scratch), source, warehouse)
    return raw_table(warehouse, source).read()


def ingest_folder(
    folder: str, warehouse: Warehouse, sources: Sequence[Source] = MUTABLE_SOURCES
) -> DataFrame:
    """Fully refresh the raw tables from the folder, so that reruns are idempotent.

    Returns the stored ingestion ledger: counts of lines read, skipped, loaded and rejected per file. The job
    fails if the counts don't reconcile. For incremental loads, see ``tillmark.streaming.extracts``.
    """

    def load_source(source: Source | None) -> None:
        if source is not None:
            load_lines(lines, source, warehouse)
        else:
            is_known_source = col("source_name").isin(
                [known_source.name for known_source in sources]
            )
            unmatched_lines = lines.filter(~is_known_source & ~col("is_skipped")).drop(
                "is_skipped"
            )
            quarantine_table(warehouse, None).replace(
                unmatched_lines.withColumn("problem", lit("unknown source"))
            )

    table = warehouse.table(
        LAYER,
        "extract_ledger",
        description="What became of the lines of each extract file.",
    )
    with Scratch(warehouse.spark, "headers") as scratch:
        lines = mark_skipped_lines(_read_folder(warehouse.spark, folder), scratch)
        map_concurrently(warehouse.spark, load_source, (*sources, None))
        ledger = table.replace(_build_ingestion_ledger(lines, warehouse, sources))
    if mismatch := ledger.filter(
        "lines_read <> lines_skipped + lines_loaded + lines_rejected"
    ).first():
        raise TillmarkError(f"lines are unaccounted for: {mismatch}")
    return ledger


def _read_folder(spark: SparkSession, folder: str) -> DataFrame:
    if hidden_paths := FileSystem(spark, folder).hidden_data(folder):
        raise TillmarkError(
            f"Spark skips names that start with _ or a dot; rename or remove {', '.join(hidden_paths)}"
        )
    return read_lines(spark.read, folder)


def _split_raw_and_quarantine(
    parsed: DataFrame, source: Source, warehouse: Warehouse
) -> list[tuple[Table, DataFrame]]:
    valid = parsed.filter("problem IS NULL").selectExpr(*source.columns, "file_name")
    rejected = (
        parsed.filter("problem IS NOT NULL")
        .selectExpr(*_QUARANTINE_COLUMNS)
        .hint("rebalance")
    )
    return [
        (raw_table(warehouse, source), valid),
        (quarantine_table(warehouse, source), rejected),
    ]


def _build_ingestion_ledger(
    lines: DataFrame, warehouse: Warehouse, sources: Sequence[Source]
) -> DataFrame:
    """Count each file's input lines and stored rows independently, for reconciliation."""
    dfs = [
        lines.selectExpr(
            "source_name", "file_name", "if(is_skipped, 'skipped', 'parsed') AS kind"
        )
    ]
    for source in sources:
        loaded = raw_table(warehouse, source).read()
        dfs.append(
            loaded.selectExpr(
                f"'{source.name}' AS source_name", "file_name", "'loaded' AS kind"
            )
        )
    for source in (*sources, None):
        rejected = quarantine_table(warehouse, source).read()
        dfs.append(
            rejected.selectExpr("source_name", "file_name", "'rejected' AS kind")
        )
    return (
        union_all(dfs)
        .groupBy("source_name", "file_name")
        .agg(
            expr("count_if(kind IN ('skipped', 'parsed')) AS lines_read"),
            expr("count_if(kind = 'skipped') AS lines_skipped"),
            expr("count_if(kind = 'loaded') AS lines_loaded"),
            expr("count_if(kind = 'rejected') AS lines_rejected"),
        )
    )


def _parse_source_and_file_name(lines: DataFrame, folder: str) -> tuple[Column, Column]:
    """Derive ``source_name`` and ``file_name`` by splitting the path relative to ``folder`` at the first slash."""
    root = FileSystem(lines.sparkSession, folder).uri_path(folder) + "/"
    path = col("_metadata.file_path")
    relative_path = substr(path, instr(path, root) + len(root))
    source_name = substring_index(
        substring_index(relative_path, "/", 1), "source_name=", -1
    )
    file_name = substr(relative_path, instr(relative_path, "/") + 1)

    def percent_decode(name: Column) -> Column:
        return when(
            name.contains("%"), url_decode(replace(name, lit("+"), lit("%2B")))
        ).otherwise(name)

    return percent_decode(source_name).alias("source_name"), percent_decode(
        file_name
    ).alias("file_name")
