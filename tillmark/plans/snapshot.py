"""Per-run source snapshots and joins between sales and their lookups."""

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tillmark.errors import MissingTableError
from tillmark.functions.text import full_name
from tillmark.operators.bitmaps import Bitmap
from tillmark.operators.joins import LookupJoiner, fits_broadcast, try_build_bitmap
from tillmark.plans.staging import stage
from tillmark.session import once_per_item
from tillmark.sources.names import quote_identifier
from tillmark.sources.parquet import conform_to_schema, read_source
from tillmark.sources.schemas import (
    MUTABLE_SOURCES,
    CUSTOMER,
    PRODUCT,
    SALES,
    UPDATED_AT_COLUMN,
    Source,
)

# Join order for shuffle joins: customers come last to minimize shuffling of their wide columns.
LOOKUPS = (PRODUCT, CUSTOMER)

# Aliases for lookup columns whose names would collide or be misleading after joining to sales.
LOOKUP_COLUMN_ALIASES = {
    CUSTOMER: {
        "email": "customer_email",
        "is_active": "customer_is_active",
        UPDATED_AT_COLUMN: "customer_updated_at",
    },
    PRODUCT: {
        "unit_price": "list_price",
        "is_active": "product_is_active",
        UPDATED_AT_COLUMN: "product_updated_at",
    },
}


def missing_flag(lookup: Source) -> str:
    """Return the name of the column that flags resolved sales with no match in the lookup."""
    return f"is_missing_{lookup.name}"


def timestamp_column(source: Source) -> str:
    """Return the name of the source's update timestamp column in resolved sales."""
    return (
        UPDATED_AT_COLUMN
        if source is SALES
        else LOOKUP_COLUMN_ALIASES[source][UPDATED_AT_COLUMN]
    )


def filter_matched_sales(resolved_df: DataFrame, *lookups: Source) -> DataFrame:
    """Return the resolved sales that match all the given lookups."""
    return resolved_df.filter(
        " AND ".join(f"NOT {missing_flag(lookup)}" for lookup in lookups) or "true"
    )


class Snapshot:
    """Opens each source once, on first use, so that all models in a run read the same rows.

    ``origin`` is the location or catalog schema that the sources are read from, if any.
    """

    def __init__(
        self,
        reader: Callable[[Source], DataFrame],
        origin: "CatalogSources | str | None" = None,
    ):
        self.origin = origin
        self._raw = once_per_item(reader)
        self._staged = once_per_item(lambda source: stage(self.raw(source), source))
        self._lookup = once_per_item(self._lookup_rows)
        self._known_ids = once_per_item(self._id_bitmap)

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Snapshot":
        """Create a snapshot from a directory in which each source is a stored table or a Parquet extract."""
        return cls(lambda source: read_source(spark, location, source), location)

    @classmethod
    def of(cls, sources: Mapping[Source, DataFrame]) -> "Snapshot":
        """Create a snapshot from existing DataFrames."""
        return cls(sources.__getitem__)

    def raw(self, source: Source) -> DataFrame:
        return self._raw(source)

    def staged(self, source: Source) -> DataFrame:
        return self._staged(source)

    def watermarked(self) -> dict[str, DataFrame]:
        """Return the staged sources that have a watermark, keyed by name."""
        return {source.name: self.staged(source) for source in MUTABLE_SOURCES}

    def lookup(self, source: Source, columns: Collection[str]) -> DataFrame:
        """Return the staged customers or products, pruned to the join key and any of ``columns`` they provide."""
        lookup_df = self._lookup(source)
        return lookup_df.selectExpr(
            *(
                name
                for name in lookup_df.columns
                if name == source.key or name in columns
            )
        )

    def shuffles_sales(self, source: Source, columns: Collection[str] = ()) -> bool:
        """Return whether :meth:`resolve` must shuffle the sales to add the lookup's missing flag and ``columns``."""
        return not (
            fits_broadcast(self._found(source, columns))
            or self._stand_in(source, columns)
        )

    def has_id_bitmap(self, source: Source) -> bool:
        """Return whether the lookup's ids are unique and can be broadcast as a bitmap."""
        return self._known_ids(source) is not None

    @cached_property
    def joiner(self) -> LookupJoiner:
        """The lookup joiner for this snapshot's sales or a subset of them."""
        return LookupJoiner(self.staged(SALES), SALES.key)

    def resolve(
        self,
        *lookups: Source,
        columns: Collection[str] = (),
        part: DataFrame | None = None,
    ) -> DataFrame:
        """Add a :func:`missing_flag` per lookup and the lookups' ``columns`` to all sales, or to the subset ``part``.

        A null id counts as missing; an inactive lookup row counts as a match. Requesting fewer columns allows
        larger lookups to be broadcast. If only the flag is needed, a bitmap of the lookup's ids is sufficient.
        """
        return self._resolve(
            self.joiner, self.staged(SALES) if part is None else part, lookups, columns
        )

    def resolve_updates(
        self, updates_df: DataFrame, *lookups: Source, columns: Collection[str] = ()
    ) -> DataFrame:
        """Like :meth:`resolve`, for sales from outside the snapshot, such as a deduplicated micro-batch."""
        return self._resolve(
            LookupJoiner(updates_df, SALES.key), updates_df, lookups, columns
        )

    def known_sales(self, *lookups: Source, columns: Collection[str] = ()) -> DataFrame:
        """Return the sales that match all the given lookups, with the lookups' ``columns``."""
        return filter_matched_sales(self.resolve(*lookups, columns=columns), *lookups)

    def _resolve(
        self,
        joiner: LookupJoiner,
        sales_df: DataFrame,
        lookups: Iterable[Source],
        columns: Collection[str],
    ) -> DataFrame:
        for lookup in lookups:
            flag = missing_flag(lookup)
            lookup_df = self._found(lookup, columns)
            if not fits_broadcast(lookup_df) and (
                bitmap := self._stand_in(lookup, columns)
            ):
                sales_df = bitmap.flag(sales_df, flag).withColumn(flag, ~col(flag))
            else:
                sales_df = joiner.left_join(sales_df, lookup_df, lookup.key).withColumn(
                    flag, isnull(flag)
                )
        return sales_df

    def _found(self, source: Source, columns: Collection[str]) -> DataFrame:
        return self.lookup(source, columns).selectExpr(
            "*", f"false AS {missing_flag(source)}"
        )

    def _stand_in(self, source: Source, columns: Collection[str]) -> Bitmap | None:
        """Return an id bitmap that can replace the lookup join, or None if there isn't one."""
        return (
            self._known_ids(source)
            if self.lookup(source, columns).columns == [source.key]
            else None
        )

    def _id_bitmap(self, source: Source) -> Bitmap | None:
        """Try to build the lookup's id bitmap. Return None for duplicate ids, where a join would fan out the sales."""
        bitmap = try_build_bitmap(self.staged(source), source.key)
        return None if bitmap is None or bitmap.has_repeats else bitmap

    def _lookup_rows(self, source: Source) -> DataFrame:
        df = self.staged(source).withColumnsRenamed(LOOKUP_COLUMN_ALIASES[source])
        return (
            df.withColumn("customer_name", full_name("first_name", "last_name"))
            if source is CUSTOMER
            else df
        )


@dataclass(frozen=True)
class CatalogSources:
    """Source tables referenced by fully qualified name: ``<catalog>.<schema>.<table>``."""

    catalog: str
    schema: str

    def name_of(self, source: Source) -> str:
        return quote_identifier(self.catalog, self.schema, source.table)

    def read(self, spark: SparkSession, source: Source) -> DataFrame:
        """Refresh and read the table, cast to the declared schema. Raise if the table or a column is missing."""
        if not spark.catalog.tableExists(name := self.name_of(source)):
            raise MissingTableError(f"the catalog has no source table {name}")
        spark.catalog.refreshTable(name)
        return conform_to_schema(spark.table(name), source)


# Entry points accept sources as a snapshot, a catalog schema or a storage location.
Sources = Snapshot | CatalogSources | str


def as_snapshot(spark: SparkSession, sources: Sources) -> Snapshot:
    if isinstance(sources, CatalogSources):
        return Snapshot(lambda source: sources.read(spark, source), sources)
    return Snapshot.at(spark, sources) if isinstance(sources, str) else sources
