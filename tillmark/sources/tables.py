"""Parquet tables with atomic overwrite, append and merge.

Plain Parquet has no ``MERGE``, and Spark cannot overwrite a directory that it is reading. Every write
therefore goes to a new directory under ``data/``, and a small manifest in ``versions/`` then lists the
directories that make up the table. An interrupted write leaves the previous version intact. This module
never deletes data.

A keyed table is partitioned by key range regardless of its size, and a merge rewrites the affected
partitions (copy-on-write), so a read is always a plain Parquet scan. After a large merge, a partition
has two directories: one for the upserted rows and one for the unchanged rows.
"""

import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.types import IntegralType, StructType

from tillmark.errors import MissingTableError, SchemaError
from tillmark.operators.joins import fits_broadcast, build_key_set, without_keys
from tillmark.operators.merge import require_unique_keys, upsert
from tillmark.session import map_concurrently, run_concurrently
from tillmark.sources.files import FileSystem, CommitLog, write_parquet
from tillmark.sources.glossary import add_column_comments
from tillmark.sources.names import register_table

# Each key range holds 2 ** RANGE_BITS ids. Ranges map to partitions round-robin, which caps the directory count for sparse ids.
# Tables with more than 17 billion ids need wider ranges; the setting takes effect whenever a table is overwritten.
RANGE_BITS = 22
RANGE_BITS_SETTING = "spark.tillmark.rangeBits"
MAX_PARTITIONS = 4096

_PARTITION_COLUMN = "key_range"

# Within a partition, runs of 2 ** _RUN_BITS ids map to stripes round-robin. This spreads even the newest partition,
# which is only partly filled and receives most merges, across several tasks.
_RUN_BITS = 12
_STRIPES = 8

# Skip the shuffle before a write only if the average number of files per partition
# and the number of rows each task has to sort stay within these limits.
_MAX_FILES_WITHOUT_SHUFFLE = 3 * _STRIPES
_MAX_ROWS_WITHOUT_SHUFFLE = 2 << RANGE_BITS

# Maps each directory affected by a set of keys to the span (max - min) of those keys within its partition.
_AffectedPartitions = Mapping[str, int | None]


class MicroBatchId(NamedTuple):
    """Identifies a stream's micro-batch for idempotent writes: a table skips batches it has already committed."""

    stream: str
    number: int


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a table version, whose data is all rows in ``folders`` (relative to ``data/``)."""

    number: int = 0
    schema: dict[str, Any] | None = None
    description: str | None = None
    key: str | None = None
    range_bits: int = RANGE_BITS
    folders: list[str] = field(default_factory=list)
    steps: dict[str, int] = field(default_factory=dict)

    def includes(self, batch_id: MicroBatchId | None) -> bool:
        return (
            batch_id is not None
            and self.steps.get(batch_id.stream, -1) >= batch_id.number
        )


@dataclass(frozen=True)
class Write:
    """A staged overwrite or merge. Its files are complete, and become visible to readers once it is published.

    ``written`` holds the incoming rows, read back from storage.
    """

    table: "Table"
    old: TableVersion
    new: TableVersion
    written: DataFrame
    is_merge: bool = False

    @cached_property
    def before(self) -> DataFrame:
        """The table's rows before this write; empty if the write creates the table."""
        return self.table.read(self.old) if self.old.number else self.written.limit(0)

    @cached_property
    def after(self) -> DataFrame:
        """The table's rows after this write, whether or not it has been published."""
        return self.table.read(self.new) if self.is_merge else self.written

    def publish(self, batch_id: MicroBatchId | None = None) -> "Write":
        self.table.publish(self.new, batch_id)
        return self


class Table:
    """A versioned Parquet table stored at ``path``. Merging requires a ``key``, which is the first column.

    If ``catalog_name`` is set, each published version is also registered under that name in the Spark catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str | None = None,
        description: str | None = None,
        catalog_name: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self._description = description
        self._catalog_name = catalog_name
        self._files = FileSystem(spark, path)
        self._journal = CommitLog(self._files, f"{path}/versions")

    def version(self) -> TableVersion:
        """Return the current version, which is number 0 before the first write."""
        return TableVersion(**self._journal.latest() or {})

    def exists(self) -> bool:
        return self._journal.has(1)

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot of ``version``, by default the current one. Later writes don't affect the result."""
        version = version or self.version()
        return self._scan(version, version.folders)

    def read_matching(self, df: DataFrame) -> DataFrame:
        """Read the current rows whose key appears in ``df``, scanning only the partitions for those keys."""
        version = self.version()
        return self._scan(version, self._touched(version, df)).join(
            build_key_set(df, self.key), self.key, "left_semi"
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.publish(TableVersion(schema=schema.jsonValue()))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        return self.draft_replacement(df).publish().written

    def load(self, df: DataFrame) -> DataFrame:
        """Overwrite the table like :meth:`replace`, for input that is cheap to read twice, such as an extract.

        The key distribution is checked first, and input already clustered by key range is written without a shuffle.
        """
        return self.draft_replacement(df, try_in_place=True).publish().written

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Overwrite the table with ``transform`` applied to its rows. Fails if a concurrent write commits first."""
        base_version = self.version()
        return (
            self.draft_replacement(transform(self.read(base_version)), base_version)
            .publish()
            .written
        )

    def append(self, df: DataFrame, batch_id: MicroBatchId | None = None) -> None:
        """Append ``df`` to an unkeyed table as a new directory. Other writers may append while its files are written."""
        base_version = self.version()
        if self.key or base_version.key:
            raise SchemaError(
                f"{self.path} has a key; merge into it instead of appending"
            )
        if base_version.includes(batch_id):
            return
        df = self._fitting(base_version, df)
        folders = self._write(df)
        base_version = self.version()
        if not base_version.includes(batch_id):
            self.publish(
                replace(
                    base_version,
                    schema=df.schema.jsonValue(),
                    folders=base_version.folders + folders,
                ),
                batch_id,
            )

    def merge(self, df: DataFrame, batch_id: MicroBatchId | None = None) -> None:
        """Upsert ``df`` by key, leaving all other rows unchanged."""
        if not self.version().includes(batch_id):
            self.draft_merge(df).publish(batch_id)

    def draft_replacement(
        self,
        df: DataFrame,
        base_version: TableVersion | None = None,
        try_in_place: bool = False,
    ) -> Write:
        """Stage a :meth:`replace`, or a :meth:`load` if ``try_in_place`` is set, without publishing it."""
        base_version = base_version or self.version()
        df = add_column_comments(df)
        staged = self._next(replace(base_version, folders=[]), df)
        staged = replace(
            staged,
            folders=(
                self._write_partitions(df, staged, try_in_place)
                if staged.key
                else self._write(df)
            ),
        )
        return Write(self, base_version, staged, self.read(staged))

    def draft_merge(self, df: DataFrame) -> Write:
        """Stage a :meth:`merge` without publishing it. Fails on null or duplicate keys."""
        base_version = self.version()
        if self.key is None or (base_version.folders and base_version.key != self.key):
            raise SchemaError(
                f"merging into {self.path} needs a key, and the table must have been written with it"
            )
        df = self._fitting(base_version, df)
        staged = self._next(base_version, df)
        # Write large inputs directly to their partitions so that they are written only once.
        is_large = not fits_broadcast(df)
        incoming_folders = (
            self._write_partitions(df, staged) if is_large else self._write(df)
        )
        written_df = self._scan(staged, incoming_folders)

        def rewrite_partitions() -> list[str]:
            affected = self._touched(base_version, written_df)
            if is_large and not fits_broadcast(
                self._scan(staged, [*affected, *incoming_folders])
            ):
                new_folders = self._keep_beside(affected, incoming_folders, staged)
            else:
                new_folders = self._merge_partitions(affected, written_df, staged)
            return [
                folder for folder in base_version.folders if folder not in affected
            ] + new_folders

        _, folders = run_concurrently(
            self.spark,
            lambda: require_unique_keys(written_df, self.key, self.path),
            rewrite_partitions,
        )
        return Write(
            self,
            base_version,
            replace(staged, folders=folders),
            written_df,
            is_merge=True,
        )

    def publish(
        self, version: TableVersion, batch_id: MicroBatchId | None = None
    ) -> None:
        """Commit a modified copy of the current version as the next one. Fails if a concurrent write committed first."""
        version = replace(
            version,
            number=version.number + 1,
            key=self.key or version.key,
            description=self._description or version.description,
            steps=version.steps
            | ({batch_id.stream: batch_id.number} if batch_id else {}),
        )
        self._journal.publish(version.number, asdict(version))
        if self._catalog_name:
            self.declare(self._catalog_name)

    def declare(self, name: str) -> None:
        """Register the current version under ``name`` in the Spark catalog."""
        version = self.version()
        register_table(
            self.spark,
            name,
            self._schema(version),
            self.location(version),
            version.description,
        )

    def location(self, version: TableVersion | None = None) -> str:
        """Return a single path, a glob if necessary, from which any Hadoop-based Parquet reader can load a version."""
        first, *others = (version or self.version()).folders or ["none"]
        return self._files.absolute(
            self._data_path("{" + ",".join((first, *others)) + "}" if others else first)
        )

    def compact(self) -> str:
        """Compact the table into large files and return its :meth:`location`. Useful after many appends."""
        self.update(lambda df: df if self.version().key else df.hint("rebalance"))
        return self.location()

    def unused_folders(self) -> list[str]:
        """List the data directories not referenced by the current version. Safe to delete while no job uses the table."""
        referenced = set(self.version().folders)
        partitioned_roots = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        stored = {*self._files.names(f"{self.path}/data")} - partitioned_roots
        stored.update(
            partition
            for root in partitioned_roots
            for partition in self._partitions(root)
        )
        return sorted(map(self._data_path, stored - referenced))

    def _fitting(self, version: TableVersion, df: DataFrame) -> DataFrame:
        incoming_schema = df.schema.simpleString()
        if (
            version.schema
            and (table_schema := self._schema(version).simpleString())
            != incoming_schema
        ):
            raise SchemaError(
                f"{self.path} holds {table_schema} and must be replaced to hold {incoming_schema}"
            )
        return add_column_comments(df)

    def _next(self, version: TableVersion, df: DataFrame) -> TableVersion:
        """Build the manifest for writing ``df``. The key range width can change only if no existing rows are retained."""
        bits = (
            version.range_bits
            if version.folders
            else int(self.spark.conf.get(RANGE_BITS_SETTING, str(version.range_bits)))
        )
        return replace(
            version,
            schema=df.schema.jsonValue(),
            key=self.key or version.key,
            range_bits=bits,
        )

    def _touched(self, version: TableVersion, df: DataFrame) -> _AffectedPartitions:
        """Return the directories of ``version`` that may contain a key from ``df``."""
        if not version.folders or version.key != self.key:
            return dict.fromkeys(version.folders)
        key = expr(_numeric_key_sql(df, self.key))
        bounds = (
            df.groupBy(_partition_expr(df, version))
            .agg(F.min(key), F.max(key))
            .collect()
        )
        key_spans = {
            f"{_PARTITION_COLUMN}={partition_id}": max_key - min_key
            for partition_id, min_key, max_key in bounds
        }
        return {
            folder: key_spans[name]
            for folder in version.folders
            if (name := _get_partition_name(folder)) in key_spans
        }

    def _merge_partitions(
        self, affected: _AffectedPartitions, df: DataFrame, version: TableVersion
    ) -> list[str]:
        """Upsert ``df`` and return the directories that replace the ``affected`` ones.

        If the existing data is small, it is rewritten into the same files as the incoming rows.
        """
        existing_df = self._scan(version, affected)
        if not affected or fits_broadcast(existing_df):
            return self._write_partitions(upsert(existing_df, df, self.key), version)
        return self._keep_beside(affected, self._write_partitions(df, version), version)

    def _keep_beside(
        self,
        affected: _AffectedPartitions,
        incoming_folders: Collection[str],
        version: TableVersion,
    ) -> list[str]:
        """Copy the unchanged rows of ``affected`` to new directories, and return those plus ``incoming_folders``.

        Existing rows are already partitioned, so they are copied without a shuffle or a sort. Each partition
        is anti-joined against only its own incoming keys.
        """
        output_root = uuid.uuid4().hex

        def copy_unchanged_rows(incoming_folder: str) -> str | None:
            partition = _get_partition_name(incoming_folder)
            if not (
                old_folders := sorted(
                    folder
                    for folder in affected
                    if _get_partition_name(folder) == partition
                )
            ):
                return None
            span = affected[old_folders[0]]
            unchanged_df = without_keys(
                self._scan(version, old_folders),
                self._scan(version, [incoming_folder]),
                self.key,
                span,
            )
            write_parquet(unchanged_df, self._data_path(f"{output_root}/{partition}"))
            return f"{output_root}/{partition}"

        return [
            *filter(
                None,
                map_concurrently(self.spark, copy_unchanged_rows, incoming_folders),
            ),
            *incoming_folders,
        ]

    def _write(self, df: DataFrame, *partition_by: str) -> list[str]:
        folder = uuid.uuid4().hex
        write_parquet(df, self._data_path(folder), *partition_by)
        return self._partitions(folder) if partition_by else [folder]

    def _write_partitions(
        self, df: DataFrame, version: TableVersion, try_in_place: bool = False
    ) -> list[str]:
        stripe = _key_range_expr(df, version.key, _RUN_BITS, _STRIPES)
        striped_df = df.withColumns(
            {_PARTITION_COLUMN: _partition_expr(df, version), "_stripe": stripe}
        )
        if (
            not try_in_place
            or fits_broadcast(df)
            or not _can_write_without_shuffle(striped_df)
        ):
            striped_df = striped_df.hint("rebalance", _PARTITION_COLUMN, "_stripe")
        return self._write(
            striped_df.drop("_stripe").sortWithinPartitions(
                _PARTITION_COLUMN, version.key
            ),
            _PARTITION_COLUMN,
        )

    def _partitions(self, folder: str) -> list[str]:
        names = self._files.names(self._data_path(folder))
        return [
            f"{folder}/{name}" for name in names if name.startswith(_PARTITION_COLUMN)
        ]

    def _scan(self, version: TableVersion, folders: Collection[str]) -> DataFrame:
        return self.spark.read.schema(self._schema(version)).parquet(
            *map(self._data_path, folders)
        )

    def _schema(self, version: TableVersion) -> StructType:
        if version.schema is None:
            raise MissingTableError(f"no table has been written to {self.path}")
        return StructType.fromJson(version.schema)

    def _data_path(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"


def _can_write_without_shuffle(df: DataFrame) -> bool:
    """Return whether writing without a shuffle stays within the limits on file count and rows per task."""
    files_df = df.groupBy(spark_partition_id().alias("task"), _PARTITION_COLUMN).count()
    task_rows_df = files_df.selectExpr(
        _PARTITION_COLUMN, "sum(count) OVER (PARTITION BY task) AS task_rows"
    )
    within_file_limit = f"count(*) <= {_MAX_FILES_WITHOUT_SHUFFLE} * count(DISTINCT {_PARTITION_COLUMN})"
    return bool(
        task_rows_df.selectExpr(
            f"{within_file_limit} AND max(task_rows) <= {_MAX_ROWS_WITHOUT_SHUFFLE}"
        ).first()[0]
    )


def _get_partition_name(folder: str) -> str:
    return folder.partition("/")[2]


def _partition_expr(df: DataFrame, version: TableVersion) -> Column:
    return _key_range_expr(df, version.key, version.range_bits, MAX_PARTITIONS)


def _key_range_expr(df: DataFrame, key: str, bits: int, num_buckets: int) -> Column:
    """Bucket rows by key range. Increasing ids keep recent rows together; non-integer keys all share one bucket."""
    return expr(f"pmod({_numeric_key_sql(df, key)} >> {bits}, {num_buckets})")


def _numeric_key_sql(df: DataFrame, key: str) -> str:
    return (
        f"coalesce({key}, 0L)"
        if isinstance(df.schema[key].dataType, IntegralType)
        else "0L"
    )
