"""Readers for the seven input tables, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas

TABLES = {
    "shop_events": schemas.DELIVERY,
    "raw_events": schemas.HISTORY,
    "topic_messages": schemas.MESSAGE,
    "event_lines": schemas.LINE,
    "shop_users": schemas.USER,
    "shop_products": schemas.PRODUCT,
    "metric_writes": schemas.METRIC_WRITE,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(get_table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw event deliveries, before any cleaning."""
    return read_table(spark, data_dir, "shop_events")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated events accepted by previous loads."""
    return read_table(spark, data_dir, "raw_events")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the broker's message log for the four topics."""
    return read_table(spark, data_dir, "topic_messages")


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived lines of the JSON Lines event files."""
    return read_table(spark, data_dir, "event_lines")


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user profiles."""
    return read_table(spark, data_dir, "shop_users")


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product catalogue."""
    return read_table(spark, data_dir, "shop_products")
