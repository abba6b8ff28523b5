"""Point-in-time features for each review, as of just before its arrival."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, lit, struct, try_divide, when

from shelfloom.functions.catalog import first_sales_rank
from shelfloom.functions.numeric import finite_or_null
from shelfloom.operators import changes
from shelfloom.operators.joins import find_hot_keys, skew_lookup_join
from shelfloom.operators.ordering import preceding
from shelfloom.operators.ratings import rating
from shelfloom.operators.reshaping import union_with_label
from shelfloom.sources.scratch import materialize

POINT_IN_TIME_FEATURES = (
    "price",
    "bestSalesRank",
    "product_rating",
    "n_product",
    "reviewer_rating",
    "n_reviewer",
)

_ENTITY_KEYS = {"product": "asin", "reviewer": "reviewer_id"}


def build_point_in_time_features(
    reviews: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return (review_id, received_at, overall, *POINT_IN_TIME_FEATURES) per rated review.

    Reviews without a finite rating are dropped. Features use only reviews and catalog updates
    that arrived strictly earlier. Events are pre-aggregated by entity (product or reviewer) and
    timestamp, and long histories are accumulated in chunks, so no task holds the full history of
    a popular product.
    """
    columns = "review_id", "received_at", "overall", *_ENTITY_KEYS.values()
    rated_reviews = materialize(
        reviews.where(rating().isNotNull()).select(*columns).distinct()
    ).rows
    hot_keys = _find_hot_keys_by_join(rated_reviews)

    enriched = skew_lookup_join(
        rated_reviews, _build_initial_catalog(products), "asin", hot=hot_keys["catalog"]
    )
    for entity, key in _ENTITY_KEYS.items():
        events = _build_events(rated_reviews, updates).where(col("subject") == entity)
        per_timestamp = events.groupBy("key", "received_at").agg(
            count("overall").alias("n"),
            F.sum("overall").alias("total"),
            F.max("update").alias("update"),
        )
        history = preceding(
            per_timestamp,
            ["received_at"],
            ["key"],
            ["n", "total"],
            ["update"],
            like=events,
        )
        entity_features = history.select(
            _timestamped_join_key("key"),
            try_divide("total", "n").alias(f"{entity}_rating"),
            col("n").alias(f"n_{entity}"),
            col("update").alias(f"{entity}_update"),
        )
        keyed_reviews = enriched.select("*", _timestamped_join_key(key))
        enriched = skew_lookup_join(
            keyed_reviews, entity_features, "moment", hot=hot_keys[entity]
        ).drop("moment")
    update = col("product_update")
    listing = when(update.isNull(), col("listing")).otherwise(update["listing"])
    return (
        enriched.withColumns(
            {name: listing[name] for name in ("price", "bestSalesRank")}
        )
        .fillna(0, ["n_product", "n_reviewer"])
        .select("review_id", "received_at", "overall", *POINT_IN_TIME_FEATURES)
    )


def _find_hot_keys_by_join(rated_reviews: DataFrame) -> dict[str, list[str | None]]:
    """Find the hot keys of the catalog join and of each entity's history join in one scan."""
    join_keys = {"catalog": col("asin")} | {
        name: _timestamped_join_key(key) for name, key in _ENTITY_KEYS.items()
    }
    labelled_keys = (
        struct(lit(name).alias("join"), key.alias("key")).alias(name)
        for name, key in join_keys.items()
    )
    hot_keys = find_hot_keys(rated_reviews.select(*labelled_keys), *join_keys)
    return {
        name: [key for join_name, key in hot_keys if join_name == name]
        for name in join_keys
    }


def _build_events(rated_reviews: DataFrame, updates: DataFrame) -> DataFrame:
    """Union ratings and updates as (subject, key, received_at) events. Deletes have a null listing."""
    rating_events = {
        entity: rated_reviews.dropna(subset=key).select(
            col(key).alias("key"), "received_at", "overall"
        )
        for entity, key in _ENTITY_KEYS.items()
    }
    listing = _listing_struct(finite_or_null(col("price")), first_sales_rank())
    upserted_listing = when(col("change_type") == changes.UPSERT, listing)
    update_events = updates.where(changes.is_valid_update()).select(
        lit("product").alias("subject"),
        col("asin").alias("key"),
        "received_at",
        changes.update_precedence()
        .withField("listing", upserted_listing)
        .alias("update"),
    )
    return union_with_label("subject", rating_events).unionByName(
        update_events, allowMissingColumns=True
    )


def _build_initial_catalog(products: DataFrame) -> DataFrame:
    listing = _listing_struct(
        avg(finite_or_null(col("price"))), F.min(first_sales_rank())
    )
    return products.groupBy("asin").agg(listing.alias("listing"))


def _listing_struct(price: Column, rank: Column) -> Column:
    return struct(price.alias("price"), rank.alias("bestSalesRank"))


def _timestamped_join_key(key: str) -> Column:
    """Build a composite join key from `received_at` and `key`. It is null if the key is null."""
    return concat(col("received_at").cast("string"), lit("|"), key).alias("moment")
