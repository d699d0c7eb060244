"""Mirror the snapshot's small set of keys to Redis for dashboards that read from it."""

from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_millis


@dataclass(frozen=True)
class RedisMirror:
    """A ``Snapshot`` callback that also writes every published key to Redis."""

    client: Any

    @classmethod
    def connect(cls, url: str) -> Self:
        """Create a mirror from a ``redis://`` URL. Requires the ``redis`` package."""
        try:
            import redis
        except ImportError as error:
            raise ImportError(
                "Mirroring to Redis needs: pip install 'shoptrail[redis]'"
            ) from error
        return cls(redis.Redis.from_url(url))

    def __call__(self, entries: DataFrame) -> None:
        """Write entries (one row per key) in one transaction, keeping their snapshot expiry."""
        expires_ms = (
            unix_millis("metric_time") + col("ttl_seconds").cast("bigint") * 1000
        )
        transaction = self.client.pipeline(transaction=True)
        for key, value, expires_at in entries.select(
            "metric_key", "metric_value", expires_ms
        ).collect():
            transaction.set(key, value or "", pxat=expires_at)
        transaction.execute()
