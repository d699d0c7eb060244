"""Shopper behaviour analytics: sessions, journeys, searches and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import journeys, sessions, shoppers
from shoptrail.plans.common import TODAY
from shoptrail.sources.datasets import read_feed, read_history, read_users


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session's user, time range, events, duration and exit reason."""
    return sessions.session_summary(read_history(spark, data_dir))


def session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each session's furthest funnel stage with its recorded exit reason."""
    return sessions.session_outcomes(read_history(spark, data_dir))


def inactivity_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits, splitting on inactivity gaps over 30 minutes."""
    return sessions.inactivity_visits(read_history(spark, data_dir))


def crawler_sessions(
    spark: SparkSession, data_dir: str, threshold: int = 20
) -> DataFrame:
    """Detect likely crawler sessions from their product views per minute."""
    return sessions.crawler_sessions(read_history(spark, data_dir), threshold)


def top_session_paths(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Return the most common session paths and their revenue."""
    return journeys.get_top_paths(read_history(spark, data_dir), n)


def search_term_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zero-result searches and conversion to views, cart adds and purchases by term."""
    return journeys.compute_search_conversion(read_feed(spark, data_dir))


def referrer_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to traffic sources using first-touch, last-touch and linear models."""
    return journeys.compute_referrer_attribution(read_feed(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend by week for each weekly cohort of new users."""
    return shoppers.compute_cohort_retention(read_history(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active user counts for each day."""
    return shoppers.rolling_active_users(read_history(spark, data_dir))


def buyer_value_scores(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return shoppers.compute_rfm_scores(
        read_history(spark, data_dir), read_users(spark, data_dir), as_of
    )
