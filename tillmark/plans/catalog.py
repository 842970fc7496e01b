"""Definitions of the ten models: their names, layers, inputs and descriptions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from tillmark.errors import SelectionError
from tillmark.sources.schemas import (
    CUSTOMER,
    PARKING_SCHEMA,
    PRODUCT,
    SALES,
    UPDATED_AT_COLUMN,
    Source,
)
from tillmark.sources.tables import Table
from tillmark.sources.warehouse import Warehouse


@dataclass(frozen=True, eq=False)
class Model:
    """A view or table produced by the build. The first column is the primary key."""

    name: str
    layer: str
    columns: tuple[str, ...]
    inputs: tuple["Model | Source", ...]
    description: str

    @property
    def key(self) -> str:
        return self.columns[0]

    @cached_property
    def upstream(self) -> frozenset[str]:
        """The names of all models and source tables that this model depends on, directly or transitively."""
        dependencies = (
            {node.table} if isinstance(node, Source) else {node.name, *node.upstream}
            for node in self.inputs
        )
        return frozenset().union(*dependencies)

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(self.layer, self.name, self.key, self.description)

    def catalog_name(self, warehouse: Warehouse) -> str:
        return warehouse.catalog_name(self.layer, self.name)


@dataclass(frozen=True, eq=False)
class Track:
    """The parking, enriched sales and summary tables for one lookup.

    A sale is enriched once it matches all ``required`` lookups. The ``attributes`` are also included in the summary.
    """

    lookup: Source
    required: tuple[Source, ...]
    attributes: tuple[str, ...]
    parking: Model
    sales: Model
    summary: Model

    @property
    def rejection_reason(self) -> str:
        return f"Missing {self.lookup.key} in dim.{self.lookup.table}"

    def narrowed(self, columns: Sequence[str]) -> "Track":
        """Return a copy with the enriched sales pruned to ``columns``, so unused attributes are not joined."""
        attributes = tuple(name for name in self.attributes if name in columns)
        return replace(
            self,
            attributes=attributes,
            sales=replace(self.sales, columns=tuple(columns)),
        )


_CUSTOMER_ATTRIBUTES = ("customer_name", "customer_email", "region_id")
_PRODUCT_ATTRIBUTES = ("product_name", "category")
_SALE_FACTS = ("sales_date", "quantity", "sales_amount", UPDATED_AT_COLUMN, "loaded_at")
_TOTALS = (
    "total_orders",
    "total_quantity",
    "total_sales_amount",
    "first_sale_date",
    "last_sale_date",
    "updated_at",
)

STAGED_SALES = Model(
    "stg_sales_source",
    "staging",
    tuple(SALES.columns),
    (SALES,),
    "Sales in their standard types.",
)
STAGED_CUSTOMERS = Model(
    "stg_customer_source",
    "staging",
    tuple(CUSTOMER.columns),
    (CUSTOMER,),
    "Customers with clean names and addresses.",
)
STAGED_PRODUCTS = Model(
    "stg_product_source",
    "staging",
    tuple(PRODUCT.columns),
    (PRODUCT,),
    "Products with clean names and categories.",
)
STATUS = Model(
    "int_sales_customer_status",
    "intermediate",
    (
        *SALES.columns,
        "customer_code",
        "first_name",
        "last_name",
        "customer_email",
        "region_id",
        "customer_is_active",
        "is_missing_customer",
        "is_missing_product",
    ),
    (STAGED_SALES, STAGED_CUSTOMERS, STAGED_PRODUCTS),
    "Every sale with its customer, and whether its customer or its product is unknown.",
)
CUSTOMER_PARKING = Model(
    "park_sales_missing_customer",
    "parking",
    tuple(PARKING_SCHEMA.names),
    (STATUS,),
    "Every sale that has ever lacked its customer: since when, and when the customer turned up.",
)
PRODUCT_PARKING = Model(
    "park_sales_missing_product",
    "parking",
    tuple(PARKING_SCHEMA.names),
    (STATUS,),
    "Every sale that has ever lacked its product: since when, and when the product turned up.",
)
CUSTOMER_SALES = Model(
    "stg_customer_sales",
    "staging",
    ("sales_id", "order_number", "customer_id", *_CUSTOMER_ATTRIBUTES, *_SALE_FACTS),
    (STATUS, CUSTOMER_PARKING),
    "Sales of known customers, with the customer's details and the net amount.",
)
PRODUCT_SALES = Model(
    "stg_product_sales",
    "staging",
    (
        "sales_id",
        "order_number",
        "product_id",
        *_PRODUCT_ATTRIBUTES,
        "store_id",
        *_SALE_FACTS,
    ),
    (STATUS, CUSTOMER_PARKING, PRODUCT_PARKING),
    "Sales of known products to known customers, with the product's details and the net amount.",
)
CUSTOMER_SUMMARY = Model(
    "rpt_customer_sales_summary",
    "marts",
    ("customer_id", *_CUSTOMER_ATTRIBUTES, *_TOTALS),
    (CUSTOMER_SALES,),
    "All-time totals of each customer who has bought.",
)
PRODUCT_SUMMARY = Model(
    "rpt_product_sales_summary",
    "marts",
    ("product_id", *_PRODUCT_ATTRIBUTES, *_TOTALS),
    (PRODUCT_SALES,),
    "All-time totals of each product that has sold.",
)

CUSTOMER_TRACK = Track(
    CUSTOMER,
    (CUSTOMER,),
    _CUSTOMER_ATTRIBUTES,
    CUSTOMER_PARKING,
    CUSTOMER_SALES,
    CUSTOMER_SUMMARY,
)
PRODUCT_TRACK = Track(
    PRODUCT,
    (CUSTOMER, PRODUCT),
    _PRODUCT_ATTRIBUTES,
    PRODUCT_PARKING,
    PRODUCT_SALES,
    PRODUCT_SUMMARY,
)
TRACKS = (CUSTOMER_TRACK, PRODUCT_TRACK)

STAGING_VIEWS = {
    STAGED_SALES: SALES,
    STAGED_CUSTOMERS: CUSTOMER,
    STAGED_PRODUCTS: PRODUCT,
}

# In dependency order.
MODELS = {
    model.name: model
    for model in (
        *STAGING_VIEWS,
        STATUS,
        CUSTOMER_PARKING,
        PRODUCT_PARKING,
        CUSTOMER_SALES,
        PRODUCT_SALES,
        CUSTOMER_SUMMARY,
        PRODUCT_SUMMARY,
    )
}
TABLES = tuple(
    model for model in MODELS.values() if model not in (*STAGING_VIEWS, STATUS)
)


def get_track(model: Model) -> Track:
    """Return the track that a table belongs to."""
    return next(
        track
        for track in TRACKS
        if model in (track.parking, track.sales, track.summary)
    )


def select_models(
    names: Iterable[str], upstream: bool = False, downstream: bool = False
) -> list[Model]:
    """Return the named models in build order, optionally including their upstream or downstream models."""
    names = set(names)
    if unknown := names - set(MODELS):
        raise SelectionError(f"no such model: {', '.join(sorted(unknown))}")
    dependencies = (
        frozenset().union(*(MODELS[name].upstream for name in names))
        if upstream
        else frozenset()
    )
    return [
        m
        for m in MODELS.values()
        if m.name in names | dependencies or (downstream and m.upstream & names)
    ]
