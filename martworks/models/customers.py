"""Customer models: current state, history and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from martworks.functions.text import usable_email
from martworks.operators.components import connected_components
from martworks.operators.history import as_of_join, build_validity_periods
from martworks.operators.latest import latest_per_key
from martworks.operators.skew import skew_join
from martworks.scratch import materialize

DETAIL_COLUMNS = ("customer_name", "email", "region")
# Sort order for selecting a customer's latest raw record: update time, then tie-breakers.
LATEST_RECORD_ORDER = ("updated_at", *DETAIL_COLUMNS, "created_at")
# Tie-breakers for versions with the same update time. Raw rows have no change id and rank lowest.
VERSION_PRECEDENCE = ("change_id", *DETAIL_COLUMNS)


def _drop_null_customer_ids(df: DataFrame) -> DataFrame:
    return df.filter(col("customer_id").isNotNull())


def current_customers(raw_customers: DataFrame) -> DataFrame:
    """Return the latest record per non-null id, with the id's raw row count as ``source_rows``."""
    latest = (
        _drop_null_customer_ids(raw_customers)
        .groupBy("customer_id")
        .agg(
            F.max(struct(*LATEST_RECORD_ORDER)).alias("current"),
            count("*").alias("source_rows"),
        )
    )
    return latest.select("customer_id", "current.*", "source_rows").select(
        *raw_customers.columns, "source_rows"
    )


def get_current_regions(raw_customers: DataFrame) -> DataFrame:
    """Return the most recently updated ``region`` for each non-null customer id."""
    regions = _drop_null_customer_ids(raw_customers).select(
        "customer_id", "updated_at", "region"
    )
    return latest_per_key(regions, ["customer_id"], ["updated_at", "region"]).drop(
        "updated_at"
    )


def _versions(customer_rows: DataFrame) -> DataFrame:
    """Return the source and change feed rows that have a customer id and an update time."""
    valid_rows = customer_rows.dropna(subset=["customer_id", "updated_at"])
    return valid_rows.select("customer_id", "updated_at", *VERSION_PRECEDENCE)


def customer_history(customer_rows: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods for each customer's name, email and region."""
    versions = _versions(customer_rows)
    return build_validity_periods(
        versions, ["customer_id"], "updated_at", DETAIL_COLUMNS, VERSION_PRECEDENCE
    )


def join_customers_as_of(
    order_changes: DataFrame, customer_rows: DataFrame
) -> DataFrame:
    """Join each distinct order change to its customer's version as of the order's update time."""
    changes = order_changes.select("change_id", "order_id", "customer_id", "updated_at")
    versions = _versions(customer_rows)
    enriched = as_of_join(
        changes,
        versions,
        ["customer_id"],
        "updated_at",
        VERSION_PRECEDENCE,
        alias="customer",
    )
    return enriched.select(
        *changes.columns,
        "customer.customer_name",
        col("customer.region").alias("customer_region"),
        col("customer.updated_at").alias("customer_updated_at"),
    ).distinct()


def resolve_customer_identities(customer_rows: DataFrame) -> DataFrame:
    """Group customer ids that are linked by a shared email address, directly or transitively.

    Returns each ``customer_id`` with ``group_id``, the minimum id in its group, and
    ``group_size``. Ids that share an email are linked to their minimum id rather than pairwise,
    so even a widely shared address produces only one edge per account.
    """
    valid_rows = _drop_null_customer_ids(customer_rows)
    email = usable_email(col("email")).alias("email")
    customer_emails = valid_rows.select(col("customer_id").alias("a"), email).dropna()
    id_ranges = customer_emails.groupBy("email").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    shared_emails = materialize(id_ranges.filter(col("b") != col("last")).drop("last"))
    components = connected_components(
        skew_join(customer_emails, shared_emails, ["email"], "inner")
    )

    group_stats = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    group_members = skew_join(components, group_stats, ["component"], "inner")
    return (
        valid_rows.select("customer_id")
        .distinct()
        .join(
            group_members.withColumnRenamed("node", "customer_id"),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
