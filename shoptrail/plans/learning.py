"""Machine learning on clickstream data: product graphs, predictions, segments and forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models import forecasts, purchases, recommendations, returns, segments
from shoptrail.operators import affinity, walks
from shoptrail.plans.common import START_OF_WEEK
from shoptrail.sources.datasets import read_feed, read_history


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over product-to-product browsing transitions."""
    return walks.compute_product_pagerank(read_history(spark, data_dir))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that shoppers compare with each other."""
    return affinity.affinity_groups(read_history(spark, data_dir))


def purchase_chance_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching a purchase from each (event type, product) state."""
    return walks.compute_purchase_probabilities(read_history(spark, data_dir))


def predict_session_purchase(
    spark: SparkSession, data_dir: str, cut_off: datetime = START_OF_WEEK
) -> DataFrame:
    """Predict purchase probability at the first view for each session from the cut-off onwards."""
    return purchases.predict_purchases(read_feed(spark, data_dir), cut_off)


def predict_user_return(
    spark: SparkSession, data_dir: str, cut_off: datetime = START_OF_WEEK
) -> DataFrame:
    """Predict each shopper's probability of being active in the week starting at the cut-off."""
    return returns.predict_returns(read_history(spark, data_dir), cut_off)


def recommend_products(
    spark: SparkSession, data_dir: str, cut_off: datetime = START_OF_WEEK, n: int = 10
) -> DataFrame:
    """Recommend the top ``n`` products that each shopper has not seen by the cut-off."""
    return recommendations.recommend(read_history(spark, data_dir), cut_off, n)


def cluster_shoppers(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster shoppers into behavioural segments."""
    return segments.cluster_shoppers(read_history(spark, data_dir), clusters)


def forecast_hourly_traffic(
    spark: SparkSession, data_dir: str, cut_off: datetime = START_OF_WEEK
) -> DataFrame:
    """Forecast events per hour and device for the week starting at the cut-off, with actuals."""
    return forecasts.forecast_traffic(read_feed(spark, data_dir), cut_off)
