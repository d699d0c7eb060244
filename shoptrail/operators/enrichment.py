"""Enrich batch or streaming events with user profiles and product catalogue data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from shoptrail.operators.skew import join_dimension


def enrich_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Join user profiles to events. Non-null profile values take precedence over event values."""
    profiles = users.select("user_id", struct(*users.columns).alias("profile"))
    return (
        join_dimension(events, profiles, "user_id")
        .withColumns(
            {
                "known_user": col("profile.user_id").isNotNull(),
                "user_name": coalesce("profile.name", "user_name"),
                "user_segment": coalesce("profile.user_segment", "user_segment"),
                "device": coalesce("profile.device", "device"),
                "city": coalesce("profile.city", "location.city"),
                "country": coalesce("profile.country", "location.country"),
                "join_date": col("profile.join_date"),
            }
        )
        .drop("profile", "location")
    )


def enrich_products(events: DataFrame, products: DataFrame) -> DataFrame:
    """Fill null product attributes from the catalogue, e.g. an add-to-cart event's category."""
    listings = products.select("product_id", struct(*products.columns).alias("listing"))
    return (
        join_dimension(events, listings, "product_id")
        .withColumns(
            {
                "listed": col("listing.product_id").isNotNull(),
                "product_name": coalesce("product_name", "listing.name"),
                "product_category": coalesce("product_category", "listing.category"),
                "product_price": coalesce("product_price", "listing.price"),
                "product_rating": coalesce("product_rating", "listing.rating"),
                "list_price": col("listing.price"),
            }
        )
        .drop("listing")
    )
