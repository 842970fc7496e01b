"""Entity resolution for likely duplicate customer records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, explode, expr, lit

from tillmark.functions.text import clean_email, null_if_blank
from tillmark.operators.components import find_connected_components
from tillmark.operators.joins import left_join_lookup
from tillmark.sources.scratch import Scratch


def cluster_duplicate_customers(customers: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each customer's ``cluster_id`` (the minimum ID in its connected component) and ``cluster_size``.

    Records are linked by a shared non-blank customer code or normalized email. Records that share a value link
    only to the minimum ID among them, so a placeholder used by millions does not cause a pairwise explosion.
    """
    identifiers = array(
        concat(lit("code:"), null_if_blank(col("customer_code"))),
        concat(lit("email:"), null_if_blank(clean_email("email"))),
    )
    customer_identifiers = customers.select(
        "customer_id", explode(identifiers).alias("identifier")
    ).dropna()
    shared_identifiers = customer_identifiers.groupBy("identifier").agg(
        F.min("customer_id").alias("first_id"), count("*").alias("holders")
    )
    shared_identifiers = scratch.save(shared_identifiers.filter("holders > 1"))
    edges = left_join_lookup(
        customer_identifiers, shared_identifiers, "identifier", "customer_id"
    ).select("customer_id", "first_id")

    components = find_connected_components(edges, scratch).toDF(
        "customer_id", "cluster_id"
    )
    cluster_sizes = components.groupBy("cluster_id").agg(
        expr("count(*) + 1 AS cluster_size")
    )
    members = left_join_lookup(components, cluster_sizes, "cluster_id", "customer_id")
    clustered_customers = members.unionByName(
        cluster_sizes.withColumn("customer_id", col("cluster_id"))
    )
    return (
        customers.select("customer_id")
        .join(clustered_customers, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(cluster_id, customer_id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )
