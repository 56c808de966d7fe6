"""Identity resolution for customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from sluicebox.functions.text import normalize_text
from sluicebox.operators.components import connected_components
from sluicebox.operators.joins import join_dimension
from sluicebox.registry import job
from sluicebox.schemas import CUSTOMERS, LEGACY_CUSTOMERS
from sluicebox.sources.tables import read_tables
from sluicebox.workspace import staged


@job
def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by shared email addresses, across the legacy and current schemas.

    The cluster ID is the smallest customer ID in the cluster.
    """
    current, legacy = (
        df.select("customer_id", "email")
        for df in read_tables(spark, data_dir, CUSTOMERS, LEGACY_CUSTOMERS)
    )
    return cluster_accounts(current.unionByName(legacy))


def cluster_accounts(accounts: DataFrame) -> DataFrame:
    """Return ``cluster_id`` and ``cluster_size`` per ``customer_id``, given (``customer_id``, ``email``) rows."""
    emails = accounts.where(col("email").contains("@")).select(
        "customer_id", normalize_text("email").alias("address")
    )
    # Linking each account to the smallest customer ID with the same email needs one edge per account, not per pair.
    shared_emails = (
        emails.groupBy("address")
        .agg(
            F.min("customer_id").alias("first_holder"),
            F.max("customer_id").alias("last_holder"),
        )
        .where("first_holder < last_holder")
    )
    edges = join_dimension(emails, shared_emails, "address")
    members = staged(
        connected_components(edges.selectExpr("first_holder AS a", "customer_id AS b"))
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    linked_accounts = join_dimension(members, clusters, "component").withColumnRenamed(
        "node", "customer_id"
    )
    return (
        accounts.select("customer_id")
        .distinct()
        .join(linked_accounts, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(cluster_id, customer_id) AS cluster_id",
            "cluster_size",
        )
        .fillna(1, ["cluster_size"])
    )
