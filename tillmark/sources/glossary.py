"""Data dictionary. A column name has the same meaning in every source, view and table."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillmark.sources.schemas import BATCH_COLUMN, UPDATED_AT_COLUMN

COLUMN_DESCRIPTIONS = {
    "sales_id": "Identifies one line of an order.",
    "order_number": "The order that the line belongs to.",
    "customer_id": "Who bought.",
    "customer_code": "The customer's code in the business.",
    "first_name": "Given name; trimmed from staging on.",
    "last_name": "Family name; trimmed from staging on.",
    "customer_name": "Given and family name; null if either is.",
    "email": "Address; trimmed and in lower case from staging on.",
    "customer_email": "Address, trimmed and in lower case.",
    "region_id": "The region of the customer or the store.",
    "region_code": "The region's code in the business.",
    "region_name": "Name of the region; it can occur in several countries.",
    "country_name": "The country that the region lies in.",
    "is_active": "The source system's flag. Sales count either way.",
    "customer_is_active": "The source system's flag. Sales count either way.",
    "product_id": "What was bought.",
    "product_code": "The product's code in the business.",
    "product_name": "Name of the product; trimmed from staging on.",
    "category": "Category of the product; trimmed from staging on.",
    "store_id": "Where it was sold.",
    "store_code": "The store's code in the business.",
    "store_name": "Name of the store.",
    "sales_date": "The day of the sale.",
    "quantity": "Units sold.",
    "unit_price": "Price of one unit: as charged in a sale, as listed in a product.",
    "discount_amount": "Discount on the whole line.",
    "sales_amount": "Quantity times the price charged, less the discount.",
    UPDATED_AT_COLUMN: "When the source system last changed the row.",
    BATCH_COLUMN: "The delivery that the row came in.",
    "is_missing_customer": "The customer id is null or unknown.",
    "is_missing_product": "The product id is null or unknown.",
    "rejection_reason": "Which lookup the sale lacked.",
    "parked_at": "The first run that found the lookup missing.",
    "is_resolved": "The latest run found the lookup.",
    "resolved_at": "The run since which the lookup has been found; null while it is missing.",
    "loaded_at": "The run that last wrote the row.",
    "total_orders": "Number of sales.",
    "total_quantity": "Units over all sales.",
    "total_sales_amount": "Net amount over all sales.",
    "first_sale_date": "Day of the earliest sale.",
    "last_sale_date": "Day of the latest sale.",
    "updated_at": "The run that last calculated the row.",
}


def add_column_comments(df: DataFrame) -> DataFrame:
    """Add a comment to each known column. Comments are stored in Parquet metadata and shown by ``DESCRIBE``."""
    schema = StructType()
    for field in df.schema:
        comment = (
            {"comment": COLUMN_DESCRIPTIONS[field.name]}
            if field.name in COLUMN_DESCRIPTIONS
            else {}
        )
        schema.add(field.name, field.dataType, field.nullable, field.metadata | comment)
    return df if schema == df.schema else df.to(schema)
