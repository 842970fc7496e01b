"""Export an anonymized, customer-level sample to compare two implementations on identical input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, lit, pmod, xxhash64

from tillmark.functions.text import pseudonymize
from tillmark.operators.joins import build_key_set, semi_join_lookup
from tillmark.session import map_concurrently
from tillmark.sources.parquet import read_with_schema
from tillmark.sources.schemas import CUSTOMER, PRODUCT, SALES, Source

PII_COLUMNS = ("first_name", "last_name", "email")

_HASH_RANGE = 1_000_000


def export_sample(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    folder: str,
    share: float = 0.05,
    secret: str | None = None,
) -> dict[Source, DataFrame]:
    """Export a fraction (``share``) of customers with all their sales and referenced products, and return the output.

    The folder must not contain a previous export; once written, it can be used as a source location. Customers
    are sampled deterministically by a hash of their ID. Names and email addresses are pseudonymized.
    ``secret`` defaults to a checksum of all customers, which cannot be derived from the sample;
    pass one explicitly to keep pseudonyms stable when the customer data changes.
    """
    spark = customers.sparkSession
    is_sampled = pmod(xxhash64(CUSTOMER.key), _HASH_RANGE) < share * _HASH_RANGE
    secret = secret or _compute_checksum(customers)

    def write_extract(extract: tuple[Source, DataFrame]) -> DataFrame:
        source, df = extract
        df.selectExpr(*source.columns).hint("rebalance").write.parquet(
            f"{folder}/{source.table}.parquet"
        )
        return read_with_schema(spark, folder, source.table, source.schema)

    masked = customers.filter(is_sampled).withColumns(
        {name: pseudonymize(name, secret) for name in PII_COLUMNS}
    )
    sampled_sales = semi_join_lookup(
        sales.filter(is_sampled), customers.filter(is_sampled), CUSTOMER.key, SALES.key
    )
    customers_out, sales_out = map_concurrently(
        spark, write_extract, ((CUSTOMER, masked), (SALES, sampled_sales))
    )
    sold_products = products.join(
        build_key_set(sales_out, PRODUCT.key), PRODUCT.key, "left_semi"
    )
    return {
        CUSTOMER: customers_out,
        SALES: sales_out,
        PRODUCT: write_extract((PRODUCT, sold_products)),
    }


def _compute_checksum(customers: DataFrame) -> str:
    checksums = (
        bit_xor(xxhash64(lit(salt), CUSTOMER.key, *PII_COLUMNS)) for salt in (1, 2)
    )
    return ":".join(map(str, customers.agg(*checksums).first()))
