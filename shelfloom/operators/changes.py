"""Change data capture (CDC) for the catalog, and bucketing of rows by arrival period."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    make_date,
    struct,
    when,
    year,
)

from shelfloom.operators.joins import skew_lookup_join
from shelfloom.operators.ordering import top_k_per_group

UPSERT, DELETE = "upsert", "delete"
MONTHS_PER_QUARTER = 3


def is_valid_update() -> Column:
    """Check that an update has an asin, a change timestamp and a valid change type. Never null."""
    is_valid_type = coalesce(col("change_type").isin(UPSERT, DELETE), lit(False))
    return isnotnull("asin") & isnotnull("changed_at") & is_valid_type


def update_precedence() -> Column:
    """Return the sort key for a product's updates: event time, then update id."""
    return struct("changed_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update per asin by `update_precedence`, ignoring arrival time."""
    latest_first = [desc("changed_at"), desc("update_id")]
    valid_updates = updates.where(is_valid_update())
    return top_k_per_group(valid_updates, ["asin"], latest_first, 1).drop("position")


def apply_updates(
    products: DataFrame, latest_updates: DataFrame, hot: list[Any] | None = None
) -> DataFrame:
    """Merge `get_latest_updates` output into the catalog. An upsert replaces all rows of its asin."""
    unchanged = skew_lookup_join(
        products, latest_updates.select("asin"), "asin", "left_anti", hot=hot
    )
    upserts = latest_updates.where(col("change_type") == UPSERT)
    return upserts.select(*products.columns).unionByName(unchanged)


def compare_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two snapshots that are unique by asin, with `status` added, removed or kept."""
    old = before.withColumn("_was", lit(True))
    new = after.withColumn("_is", lit(True))
    status = (
        when(isnull("_was"), "added").when(isnull("_is"), "removed").otherwise("kept")
    )
    value_cols = [name for name in [*before.columns, *after.columns] if name != "asin"]
    return old.join(new, "asin", "full").select(
        "asin", status.alias("status"), *value_cols
    )


def period_start(months: int) -> Column:
    """Truncate `received_at` to the first day of its calendar period of `months` months."""
    month = F.month("received_at")
    return make_date(year("received_at"), month - (month - 1) % months, lit(1))
