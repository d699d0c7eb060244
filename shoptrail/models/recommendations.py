"""Recommend unseen products based on each user's affinity for families of related products."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    least,
    lit,
    log,
    row_number,
    sequence,
    when,
)

from shoptrail.functions.columns import first_by, stack_rows
from shoptrail.operators.affinity import find_chain_roots
from shoptrail.operators.ranking import build_rank_order, get_top_n_per_group
from shoptrail.operators.selection import (
    filter_time_range,
    filter_by_event_type,
    filter_has_product,
    filter_has_session,
    filter_has_user,
)
from shoptrail.operators.walks import count_product_transitions
from shoptrail.runtime import broadcast_if_small, checkpoint_reliably
from shoptrail.schemas import ADD_TO_CART, PRODUCT_VIEW

_GLOBAL_SCOPE = "shop"


def recommend(
    history: DataFrame, cutoff: datetime, n: int = 10, affinity_weight: float = 0.4
) -> DataFrame:
    """Return each user's top ``n`` unseen products, based on events before ``cutoff``.

    The score is a product's probability under a mixture model. With probability
    ``affinity_weight``, a user picks a family according to their past interactions, then a product
    by its popularity within that family. Otherwise they pick by global popularity.

    Within a family, the score is monotonic in popularity. The exact top ``n`` is therefore among
    the top ``n`` unseen products of each of the user's families and of the global ranking, which
    avoids a cross join between users and the full catalogue.
    """
    past_events = filter_by_event_type(
        filter_time_range(history, end=cutoff), PRODUCT_VIEW, ADD_TO_CART
    )
    interactions = filter_has_product(filter_has_user(past_events))
    seen = checkpoint_reliably(interactions.groupBy("user_id", "product_id").count())
    popularity = seen.groupBy("product_id").agg(count("*").alias("fans"))
    rankings = broadcast_if_small(
        checkpoint_reliably(
            _rank_candidates(popularity, find_product_families(interactions))
        )
    )

    user_profiles = (
        seen.join(rankings, "product_id")
        .groupBy("user_id", "shelf")
        .agg(
            F.sum("count").alias("touches"),
            least(count("*") + n, F.max("shelf_size")).alias("depth"),
        )
    )
    # Add 1 to the user's total interactions so that a single view does not imply full affinity.
    affinity = col("touches") / (
        F.max("touches").over(Window.partitionBy("user_id")) + 1
    )
    weight = when(col("shelf") == _GLOBAL_SCOPE, 0.0).otherwise(
        affinity_weight * affinity
    )
    affinity_score = F.max(col("weight") * col("shelf_share"))
    candidates = (
        user_profiles.withColumn("weight", weight)
        .withColumn("place", explode(sequence(lit(1), "depth")))
        .join(rankings, ["shelf", "place"])
        .groupBy("user_id", "product_id")
        .agg(
            (affinity_score + (1 - affinity_weight) * F.max("shop_share")).alias(
                "score"
            )
        )
        .join(seen, ["user_id", "product_id"], "left_anti")
    )
    return get_top_n_per_group(
        candidates, "user_id", build_rank_order("score", "product_id"), n
    )


def find_product_families(interactions: DataFrame) -> DataFrame:
    """Cluster products by click transitions and label each with its family's ``root``.

    An edge counts transitions in both directions, weighted by pointwise mutual information so
    that a bestseller that follows every product does not link unrelated ones. Families are the
    connected components formed by each product's strongest edge. Window partitions hold one
    product's neighbours, so their size is bounded by the catalogue.
    """
    transitions = count_product_transitions(filter_has_session(interactions)).filter(
        col("source") != col("target")
    )
    both_directions = stack_rows([("source", "target"), ("target", "source")])
    edges = (
        transitions.select(both_directions.alias("product_id", "neighbour"), "count")
        .groupBy("product_id", "neighbour")
        .agg(F.sum("count").cast("double").alias("moves"))
    )
    product_total = F.sum("moves").over(Window.partitionBy("product_id"))
    neighbour_total = F.sum("moves").over(Window.partitionBy("neighbour"))
    expected_count = (
        product_total * neighbour_total / edges.agg(F.sum("moves")).scalar()
    )
    strongest_edges = (
        edges.withColumn("strength", col("moves") * log(col("moves") / expected_count))
        .groupBy("product_id")
        .agg(
            first_by("neighbour", -col("strength"), "neighbour").alias(
                "nearest_product"
            )
        )
    )
    return find_chain_roots(checkpoint_reliably(strongest_edges))


def _rank_candidates(popularity: DataFrame, families: DataFrame) -> DataFrame:
    """Return each product's popularity rank and share: one row for its family and one global."""
    family = concat(lit("family "), coalesce("root", "product_id"))
    scope_window = Window.partitionBy("shelf")
    return (
        popularity.join(families, "product_id", "left")
        .withColumn("shelf", explode(array(family, lit(_GLOBAL_SCOPE))))
        .select(
            "shelf",
            "product_id",
            row_number()
            .over(scope_window.orderBy(*build_rank_order("fans", "product_id")))
            .alias("place"),
            count("*").over(scope_window).alias("shelf_size"),
            (col("fans") / F.sum("fans").over(scope_window)).alias("shelf_share"),
            (col("fans") / popularity.agg(F.sum("fans")).scalar()).alias("shop_share"),
        )
    )
