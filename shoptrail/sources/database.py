"""JDBC sink that writes finalized metrics to a relational database table."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from shoptrail.runtime import checkpoint_reliably


@dataclass(frozen=True)
class JdbcMetricTable:
    """A table with window_start, metric_name and metric_value columns, created if missing.

    The database's JDBC driver JAR must be on the classpath.
    """

    spark: SparkSession
    url: str
    table: str = "realtime_metrics"
    properties: Mapping[str, str] = field(default_factory=dict)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Insert only rows whose key is not already in the table, making retries idempotent."""
        self._insert(df.limit(0))
        min_start_us = df.agg(unix_micros(F.min("window_start"))).first()[0]
        if min_start_us is not None:
            existing_df = self.read().filter(
                col("window_start") >= timestamp_micros(lit(min_start_us))
            )
            self._insert(
                checkpoint_reliably(
                    df.join(existing_df, ["window_start", "metric_name"], "left_anti")
                )
            )

    def read(self) -> DataFrame:
        """Read the table. Filters are pushed down to the database."""
        return self.spark.read.jdbc(
            self.url, self.table, properties=dict(self.properties)
        )

    def _insert(self, df: DataFrame) -> None:
        df.write.jdbc(
            self.url, self.table, mode="append", properties=dict(self.properties)
        )
