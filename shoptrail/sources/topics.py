"""Transports for the four topics, backed by Kafka or by directories that emulate it.

Both accept rows of topic, msg_key, msg_value and sequence (the producer's sequence number), and
give consumers the same columns plus the partition, offset and timestamp assigned by the log.
``position`` orders messages across all topics and producers.
"""

import uuid
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    current_timestamp,
    get,
    lit,
    octet_length,
    pmod,
    shiftleft,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from shoptrail.functions.arithmetic import sum_or_zero
from shoptrail.operators import sequences
from shoptrail.operators.sequences import SkewAwareWindow
from shoptrail.schemas import (
    LONG,
    MESSAGE,
    TEXT,
    TOPIC_PARTITIONS,
    concat_schemas,
    record,
)
from shoptrail.sources.feeds import get_batch_bytes
from shoptrail.sources.storage import Journal, StoragePath
from shoptrail.sources.tables import write_once

RECEIVED_MESSAGE = concat_schemas(MESSAGE, record(sequence=LONG, position=LONG))

# The first and the last offset of each topic partition.
OffsetRanges = dict[tuple[str, int], tuple[int, int]]

_MESSAGE_BYTES = 512
# In-memory overhead per message, excluding its key and value.
_ENVELOPE_BYTES = 128

# Producer settings that preserve per-key ordering and let the broker deduplicate retries.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.enable.idempotence": "true",
    "kafka.max.in.flight.requests.per.connection": "1",
    "kafka.linger.ms": "10",
}


class Sent(NamedTuple):
    """The message count and total value bytes of a sent batch."""

    messages: int
    value_bytes: int


class TopicTransport(Protocol):
    """An interface for producing and consuming messages."""

    def send(self, messages_df: DataFrame, batch_name: str) -> Sent | None:
        """Append one batch of messages, ordered by sequence within each key.

        The input is evaluated more than once, so call ``checkpoint_reliably`` first if it is
        expensive. Returns the batch totals if the transport had to compute them anyway.
        """

    def subscribe(
        self, batch_limit: int | None = None, newcomer: StoragePath | None = None
    ) -> DataFrame:
        """Read all four topics as one stream, batched by ``spark.shoptrail.batchBytes`` by default.

        Starts at the earliest message. A consumer that passes its own directory as ``newcomer``
        skips messages from before it first subscribed, but never those sent while it was stopped.
        """


@dataclass(frozen=True)
class FolderTransport:
    """Topics as Parquet directories. Sends are idempotent, so restarts create no duplicates.

    Each batch reserves its offsets first, so they increase across all producers, and becomes
    visible to consumers only when complete. An existing ``broker_ts`` column is preserved.
    ``batch_limit`` is a number of files.
    """

    place: StoragePath

    def send(self, messages_df: DataFrame, batch_name: str) -> Sent | None:
        """Append one batch of messages, unless a batch with that name already exists."""
        target = self.place / f"batch={batch_name}"
        if target.exists():
            return None
        if "broker_ts" not in messages_df.columns:
            messages_df = messages_df.withColumn("broker_ts", current_timestamp())
        routing_key = when(col("msg_key").isNull(), col("sequence")).otherwise(
            F.hash("msg_key")
        )
        partition = pmod(
            routing_key, _lookup_long(TOPIC_PARTITIONS, col("topic"))
        ).cast("int")
        routed_df = messages_df.select(
            *("topic", "broker_ts", "msg_key", "msg_value", "sequence"),
            partition.alias("msg_partition"),
            concat_ws("/", "topic", partition).alias("lane"),
        )
        partition_stats = _collect_partition_stats(routed_df)
        next_offsets, position_shift = self._claim(partition_stats)
        counts = {(stats.topic, stats.name): stats.size for stats in partition_stats}
        sent = Sent(
            sum(counts.values()), sum(stats.value_bytes for stats in partition_stats)
        )
        key_bytes = sum(stats.key_bytes for stats in partition_stats)
        total_bytes = key_bytes + sent.value_bytes + sent.messages * _ENVELOPE_BYTES
        # Put topic first so that the window's sort also satisfies the writer's required ordering.
        window = SkewAwareWindow.of(
            routed_df, ["topic", "lane"], ["sequence"], total_bytes, counts
        )
        numbered = window.through(place=sequences.count())
        offset_columns = {
            "msg_offset": _lookup_long(next_offsets, col("lane")) + col("place") - 1,
            "position": col("sequence") + position_shift,
        }
        staging_dir = self.place / "_drafts" / uuid.uuid4().hex
        write_once(
            numbered.rows.withColumns(offset_columns).select(*RECEIVED_MESSAGE.names),
            staging_dir,
            "topic",
        )
        staging_dir.move_to(target)
        return sent

    def extents(self) -> OffsetRanges:
        """Return the reserved offset range of each topic partition without reading messages."""
        offsets = self._claims.last().get("offsets", {})
        partition_sizes = (
            (*topic_partition.rsplit("/", 1), size)
            for topic_partition, size in offsets.items()
        )
        return {
            (topic, int(partition)): (0, size - 1)
            for topic, partition, size in partition_sizes
        }

    def subscribe(
        self, batch_limit: int | None = None, newcomer: StoragePath | None = None
    ) -> DataFrame:
        """Read all four topics as one stream."""
        reader = self.place.spark.readStream.schema(_FOLDER_SCHEMA)
        if batch_limit:
            reader = reader.option("maxFilesPerTrigger", batch_limit)
        else:
            reader = reader.option(
                "maxBytesPerTrigger", get_batch_bytes(self.place.spark)
            )
        messages_df = reader.parquet(self.place.make_folder().path).select(
            *RECEIVED_MESSAGE.names
        )
        if newcomer is None:
            return messages_df
        joined_ms = (newcomer / "joined").make_folder().modified_ms()
        return messages_df.filter(col("broker_ts") >= timestamp_millis(lit(joined_ms)))

    def read(self) -> DataFrame:
        """Read all messages currently in the topics as a static DataFrame."""
        reader = self.place.spark.read.schema(_FOLDER_SCHEMA)
        return reader.parquet(self.place.make_folder().path).select(
            *RECEIVED_MESSAGE.names
        )

    @property
    def _claims(self) -> Journal:
        return Journal(self.place / "_claims")

    def _claim(self, partition_stats: list[Row]) -> tuple[dict[str, int], int]:
        """Reserve offsets. Return each partition's start offset and the sequence-to-position shift."""
        while partition_stats:
            entry_index = len(self._claims)
            reserved = {"offsets": {}, "position": 0} | self._claims.last()
            start_offsets = {
                stats.name: reserved["offsets"].get(stats.name, 0)
                for stats in partition_stats
            }
            end_offsets = {
                stats.name: start_offsets[stats.name] + stats.size
                for stats in partition_stats
            }
            position_shift = (
                reserved["position"] + 1 - min(stats.first for stats in partition_stats)
            )
            last_position = (
                max(stats.last for stats in partition_stats) + position_shift
            )
            reservation = {
                "offsets": reserved["offsets"] | end_offsets,
                "position": last_position,
            }
            # Optimistic concurrency: if another producer commits first, retry from its offsets.
            with suppress(FileExistsError):
                self._claims.append(reservation | {"by": uuid.uuid4().hex}, entry_index)
                return start_offsets, position_shift
        return {}, 0


def _collect_partition_stats(routed_df: DataFrame) -> list[Row]:
    """Collect the message count, byte sizes and sequence range of each topic partition."""
    stats_df = routed_df.groupBy("topic", col("lane").alias("name")).agg(
        count("*").alias("size"),
        sum_or_zero(octet_length("msg_key")).alias("key_bytes"),
        sum_or_zero(octet_length("msg_value")).alias("value_bytes"),
        F.min("sequence").alias("first"),
        F.max("sequence").alias("last"),
    )
    return stats_df.collect()


def _lookup_long(mapping: dict[str, int], key: Column) -> Column:
    map_column = create_map(*(lit(part) for item in mapping.items() for part in item))
    return map_column.cast("map<string, long>")[key]


# Partition columns come last, in directory nesting order.
_FOLDER_SCHEMA = concat_schemas(
    [column for column in RECEIVED_MESSAGE if column.name != "topic"],
    record(batch=TEXT, topic=TEXT),
)


@dataclass(frozen=True)
class KafkaTransport:
    """Topics on a Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    Spark's Kafka sink is at-least-once, so retrying a partly sent batch creates duplicates, which
    the history loader removes by event id. ``batch_limit`` is a number of messages.
    """

    spark: SparkSession
    servers: str

    def send(self, messages_df: DataFrame, batch_name: str) -> None:
        """Append one batch of messages."""
        writer = to_kafka_records(messages_df).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers)
        writer.options(**KAFKA_PRODUCER_OPTIONS).save()

    def subscribe(
        self, batch_limit: int | None = None, newcomer: StoragePath | None = None
    ) -> DataFrame:
        """Read all four topics as one stream."""
        reader = self.spark.readStream.format("kafka")
        records_df = reader.options(
            **self.consumer_options(batch_limit, newcomer)
        ).load()
        return from_kafka_records(records_df)

    def consumer_options(
        self, batch_limit: int | None, newcomer: StoragePath | None
    ) -> dict[str, str]:
        """Build the Kafka source options. An existing checkpoint overrides the starting offsets."""
        default_limit = max(1, get_batch_bytes(self.spark) // _MESSAGE_BYTES)
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(TOPIC_PARTITIONS),
            "startingOffsets": "earliest" if newcomer is None else "latest",
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": str(batch_limit or default_limit),
        }


def open_topics(spark: SparkSession, address: str) -> TopicTransport:
    """Return a Kafka transport for ``kafka://host:port[,host:port]``, else a folder transport."""
    if address.startswith("kafka://"):
        return KafkaTransport(spark, address.removeprefix("kafka://"))
    return FolderTransport(StoragePath(spark, address))


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema.

    Kafka preserves order only per producer, so a single task sends all of a key's messages in a
    batch. Messages with a null key need no ordering and are salted across tasks.
    """
    header = struct(
        lit("sequence").alias("key"),
        col("sequence").cast("string").cast("binary").alias("value"),
    )
    null_key_salt = when(col("msg_key").isNull(), col("sequence"))
    return (
        messages_df.repartition("msg_key", null_key_salt)
        .sortWithinPartitions("sequence")
        .select(
            "topic",
            col("msg_key").alias("key"),
            col("msg_value").alias("value"),
            array(header).alias("headers"),
        )
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages. ``sequence`` is null for external producers.

    Timestamps are Kafka's only ordering across partitions, so ``position`` combines the
    millisecond timestamp with a 20-bit tiebreaker.
    """
    header = get(F.filter("headers", lambda entry: entry["key"] == "sequence"), 0)
    sequence = header["value"].cast("string").try_cast(LONG)
    tiebreaker = coalesce(sequence, F.hash("topic", "partition") + col("offset"))
    return records_df.select(
        "topic",
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("broker_ts"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        sequence.alias("sequence"),
        (shiftleft(unix_millis("timestamp"), 20) + pmod(tiebreaker, 1 << 20)).alias(
            "position"
        ),
    )
