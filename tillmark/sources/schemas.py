"""Schema definitions for the five source tables and the other inputs."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

UPDATED_AT_COLUMN = "source_updated_at"
BATCH_COLUMN = "batch_no"

_ID = LongType()
_TEXT = StringType()
_FLAG = BooleanType()
_TIME = TimestampType()
_PRICE = DecimalType(10, 2)


def _schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


@dataclass(frozen=True, eq=False)
class Source:
    """An upstream source table. ``name`` identifies it in windows, watermarks and extract folders."""

    name: str
    table: str
    description: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def updates_table(self) -> str:
        return f"{self.name}_updates"

    @property
    def updates_schema(self) -> StructType:
        """The source schema plus the batch number. Each update is a complete new version of a row."""
        return _schema(*self.schema, batch_no=IntegerType())


SALES = Source(
    "sales",
    "sales_source",
    "Order lines as the source system holds them.",
    _schema(
        sales_id=_ID,
        order_number=_TEXT,
        customer_id=_ID,
        product_id=_ID,
        store_id=_ID,
        sales_date=DateType(),
        quantity=IntegerType(),
        unit_price=_PRICE,
        discount_amount=_PRICE,
        source_updated_at=_TIME,
    ),
)
CUSTOMER = Source(
    "customer",
    "dim_customer_source",
    "Customers as the source system holds them.",
    _schema(
        customer_id=_ID,
        customer_code=_TEXT,
        first_name=_TEXT,
        last_name=_TEXT,
        email=_TEXT,
        region_id=_ID,
        is_active=_FLAG,
        source_updated_at=_TIME,
    ),
)
PRODUCT = Source(
    "product",
    "dim_product_source",
    "Products with their list prices.",
    _schema(
        product_id=_ID,
        product_code=_TEXT,
        product_name=_TEXT,
        category=_TEXT,
        unit_price=_PRICE,
        is_active=_FLAG,
        source_updated_at=_TIME,
    ),
)
STORE = Source(
    "store",
    "dim_store_source",
    "Stores and the regions they lie in.",
    _schema(
        store_id=_ID,
        store_code=_TEXT,
        store_name=_TEXT,
        region_id=_ID,
        is_active=_FLAG,
        source_updated_at=_TIME,
    ),
)
REGION = Source(
    "region",
    "dim_region_source",
    "Regions and their countries.",
    _schema(
        region_id=_ID,
        region_code=_TEXT,
        region_name=_TEXT,
        country_name=_TEXT,
        source_updated_at=_TIME,
    ),
)

SOURCES = (SALES, CUSTOMER, PRODUCT, STORE, REGION)

# The sources that receive updates and have a watermark.
MUTABLE_SOURCES = (SALES, CUSTOMER, PRODUCT)

PARKING_SCHEMA = _schema(
    *SALES.schema,
    rejection_reason=_TEXT,
    parked_at=_TIME,
    is_resolved=_FLAG,
    resolved_at=_TIME,
)
CONTROL_SCHEMA = _schema(
    pipeline_name=_TEXT, source_name=_TEXT, last_successful_watermark=_TIME
)
