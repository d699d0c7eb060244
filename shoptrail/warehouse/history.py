"""Load the history table, deduplicating valid events and quarantining invalid ones with a reason."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from shoptrail.functions.arithmetic import money_sum, sum_or_zero
from shoptrail.functions.clock import utc_date
from shoptrail.functions.columns import first_by
from shoptrail.functions.events import is_event_type, purchase_amount
from shoptrail.operators import validation
from shoptrail.operators.wire import decode_events
from shoptrail.runtime import checkpoint_reliably, run_concurrently
from shoptrail.schemas import (
    DATE,
    EVENT,
    HISTORY,
    LONG,
    PURCHASE,
    TEXT,
    TIMESTAMP,
    TOTAL,
    concat_schemas,
    project_schema,
    record,
)
from shoptrail.sources.storage import StoragePath
from shoptrail.sources.tables import BatchLog, ParquetTable
from shoptrail.warehouse.stored_ids import StoredIds

STORED_HISTORY_SCHEMA = concat_schemas(HISTORY, record(event_date=DATE))

_PURCHASE_KEY = ["event_id", "ingestion_timestamp", "event_date"]
_COUNT_COLUMNS = ("received", "rejected", "already_stored", "repeated", "inserted")


def with_event_date(history_df: DataFrame) -> DataFrame:
    """Add the ``event_date`` partition column if it is missing."""
    if "event_date" in history_df.columns:
        return history_df
    return history_df.withColumn("event_date", utc_date("ts"))


def compute_table_stats(history_df: DataFrame) -> DataFrame:
    """Return one row with the event, user and session counts and the event time range."""
    return history_df.agg(
        count("*").alias("total_events"),
        count_distinct("user_id").alias("unique_users"),
        count_distinct("session_id").alias("unique_sessions"),
        F.min("ts").alias("first_event"),
        F.max("ts").alias("last_event"),
    )


def import_history(history: ParquetTable, source_df: DataFrame) -> None:
    """Append rows from another history table, skipping event ids that are already stored."""
    history.append(
        with_event_date(source_df).join(history.read(), "event_id", "left_anti")
    )


def with_order_lines(history: ParquetTable, events_df: DataFrame) -> DataFrame:
    """Enrich stored history rows with the ``items`` that the loader saved for each purchase."""
    is_purchase = is_event_type(PURCHASE)
    purchases_df = events_df.filter(is_purchase).join(
        _get_order_items_table(history).read(), _PURCHASE_KEY, "left"
    )
    return events_df.filter(~is_purchase).unionByName(
        purchases_df, allowMissingColumns=True
    )


def _get_order_items_table(history: ParquetTable) -> ParquetTable:
    """Return the order items table. Rows orphaned by a failed load match no history row."""
    schema = concat_schemas(
        project_schema(EVENT, "items"),
        project_schema(STORED_HISTORY_SCHEMA, *_PURCHASE_KEY),
    )
    path = StoragePath(history.place.spark, f"{history.place.path}_items")
    return ParquetTable(path, schema, ["event_id"], "event_date")


def split_messages(
    messages_df: DataFrame, folder: StoragePath
) -> tuple[DataFrame, DataFrame]:
    """Validate and write messages in one pass, and return the accepted and rejected rows.

    Rejected rows keep their raw payload alongside the reject reason.
    """
    is_rejected = col("reject_reason").isNotNull()
    validated_df = validation.screen_events(messages_df, "msg_value").withColumns(
        {
            "msg_value": when(is_rejected, col("msg_value")),
            "outcome": when(is_rejected, "refused").otherwise("accepted"),
        }
    )
    path = (folder / "screened_messages").path
    validated_df.write.parquet(path, mode="overwrite", partitionBy="outcome")
    stored_df = messages_df.sparkSession.read.schema(validated_df.schema).parquet(path)
    return (
        validation.accepted(stored_df.filter("outcome = 'accepted'")).drop(
            "outcome", "msg_value"
        ),
        validation.rejected(stored_df.filter("outcome = 'refused'")).drop("outcome"),
    )


@dataclass(frozen=True)
class SourceSpec:
    """Describes an input source for the loader.

    ``payload`` is the JSON column, ``origin`` is the column that load statistics are grouped by,
    and ``order`` lists the sort columns used to keep the first of any duplicate events.
    """

    schema: StructType
    payload: str
    origin: str
    order: Sequence[str]


@dataclass(frozen=True)
class HistoryLoader:
    """Appends batches to the history table, keeping a quarantine and load statistics in ``folder``.

    Loads are idempotent: only new ids are inserted and stored rows never change, so any batch can
    be retried after a failure. Run only one loader per table at a time.

    A duplicate can have any timestamp, so each batch is deduplicated against all stored ids.
    """

    history: ParquetTable
    intake: SourceSpec
    folder: StoragePath
    limits: Mapping[str, int] = field(default_factory=validation.LENGTH_LIMITS.copy)

    @cached_property
    def _stored_ids(self) -> StoredIds:
        return StoredIds(self.history)

    @cached_property
    def quarantine(self) -> BatchLog:
        """The log of rejected rows as received, with ``reject_reason`` and ``field_name``."""
        schema = concat_schemas(
            self.intake.schema, record(reject_reason=TEXT, field_name=TEXT)
        )
        return BatchLog(self.folder / "quarantine", schema)

    @cached_property
    def _receipts(self) -> BatchLog:
        fields = {self.intake.origin: TEXT, **dict.fromkeys(_COUNT_COLUMNS, LONG)}
        schema = record(**fields, inserted_revenue=TOTAL, loaded_at=TIMESTAMP)
        return BatchLog(self.folder / "receipts", schema)

    def load(self, batch_df: DataFrame, batch_id: int = 0) -> None:
        """Decode, validate, deduplicate and store one batch."""
        spark = self.folder.spark
        validated_df, _ = run_concurrently(
            spark, [partial(self.screen, batch_df), self._stored_ids.catch_up]
        )
        rejected_df = validation.rejected(validated_df)
        events_df = self.sort_out(validated_df)
        # Write load statistics before the events, or a retry would count them as already stored.
        log_writes = (self.quarantine, rejected_df), (
            self._receipts,
            self._receipt(rejected_df, events_df),
        )
        run_concurrently(
            spark, [partial(log.append, df, batch_id) for log, df in log_writes]
        )
        self.store(events_df)

    def screen(self, batch_df: DataFrame) -> DataFrame:
        """Decode, validate and checkpoint rows. Only rejected rows and purchases keep their payload."""
        payload_col = self.intake.payload
        validated_df = validation.screen_events(batch_df, payload_col, self.limits)
        needs_payload = col("reject_reason").isNotNull() | is_event_type(PURCHASE)
        return checkpoint_reliably(
            validated_df.withColumn(payload_col, when(needs_payload, col(payload_col)))
        )

    def sort_out(self, validated_df: DataFrame) -> DataFrame:
        """Deduplicate valid events by id and origin, keeping the first occurrence.

        Each row has its occurrence count in ``copies`` and the flags ``is_stored`` and ``is_new``.
        """
        valid_df = validation.accepted(validated_df)
        order_by = self.intake.order
        event = struct(*validation.STORED_COLUMNS, self.intake.payload)
        deduplicated_df = valid_df.groupBy("event_id", self.intake.origin).agg(
            count("*").alias("copies"),
            F.min(struct(*order_by)).alias("place"),
            first_by(event, *order_by).alias("event"),
        )
        is_first = (
            row_number().over(Window.partitionBy("event_id").orderBy("place")) == 1
        )
        is_stored = col("stored_id").isNotNull()
        stored_ids_df = self._stored_ids.among(valid_df).toDF("stored_id")
        status_flags = is_stored.alias("is_stored"), (is_first & ~is_stored).alias(
            "is_new"
        )
        joined_df = deduplicated_df.join(
            stored_ids_df, col("event_id") == col("stored_id"), "left"
        )
        return checkpoint_reliably(
            joined_df.select(
                self.intake.origin, "copies", "place", "event.*", *status_flags
            )
        )

    def store(self, events_df: DataFrame) -> None:
        """Append the events that ``sort_out`` flagged as new, writing their order items first."""
        new_df = validation.stamp_ingestion(
            events_df.filter("is_new"), datetime.now(UTC)
        )
        purchases_df = decode_events(
            new_df.filter(is_event_type(PURCHASE)), self.intake.payload, ["items"]
        )
        _get_order_items_table(self.history).append(with_event_date(purchases_df))
        self.history.append(with_event_date(new_df))

    def report(self, batch_id: int | None = None) -> DataFrame:
        """Return load statistics per origin, for all batches or only for ``batch_id``."""
        log = self._receipts
        stats_df = log.read() if batch_id is None else log.read_batches(batch_id)
        sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        by_origin = stats_df.groupBy(self.intake.origin)
        return by_origin.agg(
            *sum_exprs, money_sum("inserted_revenue").alias("inserted_revenue")
        )

    def marked_history(self) -> DataFrame:
        """Return the history table, with ``is_new`` set on rows added since this loader's first batch."""
        first_loaded_at = self._receipts.read().agg(F.min("loaded_at")).scalar()
        is_new = col("ingestion_timestamp").between(
            first_loaded_at, current_timestamp()
        )
        return self.history.read().select(
            *HISTORY.names, is_new.eqNullSafe(True).alias("is_new")
        )

    def _receipt(self, rejected_df: DataFrame, events_df: DataFrame) -> DataFrame:
        origin_col = self.intake.origin
        rejected_count = count_if(col("copies").isNull())
        valid_count = sum_or_zero("copies")
        stored_count = sum_or_zero(when(col("is_stored"), col("copies")))
        inserted_count = count_if("is_new")
        return (
            events_df.unionByName(
                rejected_df.select(origin_col), allowMissingColumns=True
            )
            .groupBy(origin_col)
            .agg(
                (rejected_count + valid_count).alias("received"),
                rejected_count.alias("rejected"),
                stored_count.alias("already_stored"),
                (valid_count - stored_count - inserted_count).alias("repeated"),
                inserted_count.alias("inserted"),
                money_sum(when(col("is_new"), purchase_amount())).alias(
                    "inserted_revenue"
                ),
                current_timestamp().alias("loaded_at"),
            )
        )
