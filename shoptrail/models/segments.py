"""Behavioural user segmentation, as an alternative to the declared segments."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count_distinct, lit, log1p, stddev_pop

from shoptrail.functions.columns import alias_columns
from shoptrail.functions.events import count_events
from shoptrail.operators.selection import filter_has_user
from shoptrail.runtime import checkpoint_reliably, run_concurrently
from shoptrail.schemas import ADD_TO_CART, PRODUCT_VIEW, PURCHASE


def cluster_shoppers(
    history: DataFrame, num_clusters: int = 4, num_inits: int = 3
) -> DataFrame:
    """Return each user's session, view, cart add and purchase counts and k-means ``cluster``.

    Counts are log-transformed so that the guest account does not dominate the scale, then
    standardised so that all four have equal weight. Users with identical counts are fitted as one
    weighted point, which makes it cheap to try ``num_inits`` seeds and keep the lowest-cost model.
    """
    counts = {
        "sessions": count_distinct("session_id"),
        "views": count_events(PRODUCT_VIEW),
        "cart_adds": count_events(ADD_TO_CART),
        "purchases": count_events(PURCHASE),
    }
    users = checkpoint_reliably(
        filter_has_user(history).groupBy("user_id").agg(*alias_columns(counts))
    )
    stats = users.agg(*(array(avg(log1p(c)), stddev_pop(log1p(c))) for c in counts))
    scaled_features = [
        (log1p(name) - mean) / stddev
        for name, (mean, stddev) in zip(counts, stats.first())
        if stddev
    ]
    if not scaled_features:
        return users.withColumn("cluster", lit(0))
    feature_vector = array_to_vector(array(*scaled_features))
    profiles = checkpoint_reliably(users.groupBy(*counts).count()).withColumn(
        "features", feature_vector
    )
    kmeans = KMeans(
        k=num_clusters,
        maxIter=100,
        tol=1e-3,
        weightCol="count",
        predictionCol="cluster",
    )
    fit_tasks = [
        partial(kmeans.fit, profiles, {kmeans.seed: seed}) for seed in range(num_inits)
    ]
    model = min(
        run_concurrently(users.sparkSession, fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )
    return model.transform(users.withColumn("features", feature_vector)).drop(
        "features"
    )
