"""Streaming consumers that update the dashboard snapshot from the four topics.

All consumers use the broker timestamp and count every JSON object, including duplicates.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    unix_micros,
    when,
)

from shoptrail.functions.arithmetic import money_sum, rounded_ratio, sum_or_zero
from shoptrail.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    period_start,
    shift_timestamp,
)
from shoptrail.functions.events import (
    null_if_empty,
    when_event_type,
    coalesce_unknown,
    purchase_amount,
)
from shoptrail.operators import sequences
from shoptrail.operators.ranking import build_rank_order, get_top_n
from shoptrail.operators.selection import fill_defaults
from shoptrail.operators.traffic import compute_event_type_shares
from shoptrail.operators.wire import decode_events
from shoptrail.schemas import METRIC_PREFIX, PRODUCT_VIEW, PURCHASE, TOTAL
from shoptrail.sources.storage import StoragePath
from shoptrail.streaming import metrics, windows
from shoptrail.streaming.jobs import StreamJob, run_jobs_concurrently
from shoptrail.streaming.snapshot import Snapshot, to_ranked_json_array
from shoptrail.streaming.tallies import (
    filter_by_dimension,
    when_dimension,
    build_counts_job,
)

TOP_LIST_LENGTH = 10

# TTL in seconds for each snapshot key of the running totals.
TOTALS_TTL_SECONDS = {
    "active_users": 300,
    "events_per_second": 60,
    "revenue_last_minute": 60,
    "top_products": 300,
    "event_types": 60,
}
WINDOW_TTL_SECONDS = 300

_PRODUCT_COLUMNS = ("product_id", "product_name", "product_category")


class LiveTotals:
    """Running totals since the consumer started: users, throughput, top products and type counts.

    Revenue is the exception: it covers only the latest clock minute.
    """

    def __init__(
        self, messages: DataFrame, snapshot: Snapshot, folder: StoragePath
    ) -> None:
        fields = ["event_type", "user_id", "product_name", "total_amount"]
        events_df = fill_defaults(decode_events(messages, "msg_value", fields))
        dimensions = {
            "undecodable": when(~col("decoded"), True),
            "type": _decoded_event_type(),
            "product": when_event_type(PRODUCT_VIEW, "product_name"),
            "user": null_if_empty("user_id"),
            "minute": when(col("decoded"), _broker_minute()),
        }
        self._writer = snapshot.writer("totals")
        self.job = build_counts_job(
            events_df.withColumn("total_amount", purchase_amount()),
            dimensions,
            ["user", "minute"],
            folder,
        ).followed_by(self._publish)

    def run(self, trigger_interval: timedelta | None = None) -> None:
        """Process the backlog, or run until interrupted if ``trigger_interval`` is set.

        The totals are published once more on exit.
        """
        try:
            run_jobs_concurrently([self.job], trigger_interval)
        finally:
            self.publish()

    def publish(self) -> None:
        """Write the current totals to the snapshot, resetting their TTL."""
        self._publish(self.job.result())

    def type_report(self) -> DataFrame:
        """Return the running count and share of each event type."""
        return compute_event_type_shares(_get_event_type_counts(self.job.result()))

    def intake_report(self) -> DataFrame:
        """Return the number of events counted and of undecodable messages skipped."""
        return self.job.result().agg(
            sum_or_zero(when_dimension("type", "events")).alias("total_events"),
            sum_or_zero(when_dimension("undecodable", "events")).alias("undecodable"),
        )

    def _publish(self, counts_df: DataFrame) -> None:
        top_products_df = get_top_n(
            filter_by_dimension(counts_df, "product"),
            build_rank_order("events", "product"),
            TOP_LIST_LENGTH,
        )
        type_counts = collect_list(when_dimension("type", struct("type", "events")))
        event_count = sum_or_zero(when_dimension("type", "events")).cast(
            "decimal(15,0)"
        )
        first_at = F.min(when_dimension("type", "first_at"))
        last_at = F.max(when_dimension("type", "last_at"))
        elapsed_micros = greatest(
            micros_between(first_at, last_at), lit(to_micros(SECOND))
        )
        metrics_df = counts_df.agg(
            sum_or_zero(when_dimension("user", "distinct_values")).alias(
                "active_users"
            ),
            rounded_ratio(event_count * to_micros(SECOND), elapsed_micros).alias(
                "events_per_second"
            ),
            money_sum(when_dimension("minute", "amount")).alias("revenue_last_minute"),
            to_json(map_from_entries(sort_array(type_counts))).alias("event_types"),
            last_at.alias("last_at"),
        ).withColumn(
            "top_products",
            to_ranked_json_array(top_products_df, name="product", count="events"),
        )
        self._writer.publish(metrics_df, col("last_at"), TOTALS_TTL_SECONDS)


class LiveThroughput:
    """Computes events per second in ten-second windows and publishes the latest to the snapshot."""

    _METRIC = "events_per_second"
    _LENGTH = 10 * SECOND

    def __init__(
        self, messages: DataFrame, snapshot: Snapshot, folder: StoragePath
    ) -> None:
        def build_report(totals_df: DataFrame) -> DataFrame:
            rate = (col("events") / (self._LENGTH / SECOND)).alias(self._METRIC)
            return totals_df.select(
                shift_timestamp("window_start", self._LENGTH).alias("shown_from"), rate
            )

        writer = snapshot.writer("window_throughput", renews=False)
        events_df = decode_events(messages, "msg_value", ["event_type"]).filter(
            "decoded"
        )
        metric = windows.WindowMetric(
            self._LENGTH, {"events": lit(1)}, report=build_report
        )
        job = windows.updating_job(
            events_df.select("broker_ts"), metric, folder, "broker_ts"
        )
        self.job = job.followed_by(
            lambda rates_df: writer.publish(
                rates_df, col("shown_from"), {self._METRIC: WINDOW_TTL_SECONDS}
            )
        )

    def timeline(self) -> DataFrame:
        """Return each value's display interval in broker time, and whether it ends by TTL expiry."""
        expires_at = shift_timestamp("shown_from", WINDOW_TTL_SECONDS * SECOND)
        reverse_time_df = self.job.result().withColumn(
            "age", -unix_micros("shown_from")
        )
        day_bucket = -unix_micros(period_start("shown_from", DAY))
        reverse_window = sequences.SkewAwareWindow.in_periods(
            reverse_time_df, "age", day_bucket
        )
        return reverse_window.before(
            next_from=sequences.min_aggregator("shown_from")
        ).rows.select(
            "shown_from",
            least(expires_at, "next_from").alias("shown_until"),
            lit(METRIC_PREFIX + self._METRIC).alias("metric_key"),
            col(self._METRIC).alias("metric_value"),
            coalesce(expires_at < col("next_from"), lit(True)).alias("lapses"),
        )


class LiveWindows:
    """Publishes the latest minute's users and sales, throughput, and top products by total views."""

    def __init__(
        self, messages: DataFrame, snapshot: Snapshot, folder: StoragePath
    ) -> None:
        self._users_writer = snapshot.writer("window_users", renews=False)
        self._sales_writer = snapshot.writer("window_sales", renews=False)
        self._users = windows.build_latest_window_job(
            decode_events(messages, "msg_value", ["user_id"]).filter("decoded"),
            metrics.active_users(),
            folder / "users",
            clock="broker_ts",
        ).followed_by(self._publish_users)
        events_df = decode_events(
            messages, "msg_value", ["event_type", "total_amount", *_PRODUCT_COLUMNS]
        )
        dimensions = {
            "type": _decoded_event_type(),
            "product": when_event_type(PRODUCT_VIEW, struct(*_PRODUCT_COLUMNS)),
            "minute": when_event_type(PURCHASE, _broker_minute()),
        }
        counts_job = build_counts_job(
            events_df, dimensions, ["minute"], folder / "sales"
        )
        self._sales = counts_job.followed_by(self._publish_sales)
        self.throughput = LiveThroughput(messages, snapshot, folder / "throughput")

    @property
    def jobs(self) -> list[StreamJob]:
        """The streaming jobs that compute the metrics."""
        return [self._users, self._sales, self.throughput.job]

    def run(self, trigger_interval: timedelta | None = None) -> None:
        """Start all metric jobs, and stop them all at the end of the backlog or when one fails."""
        run_jobs_concurrently(self.jobs, trigger_interval)

    def type_counts(self) -> DataFrame:
        """Return the running count per event type, for monitoring."""
        return _get_event_type_counts(self._sales.result())

    def _publish_users(self, users_per_minute_df: DataFrame) -> None:
        self._users_writer.publish(
            users_per_minute_df,
            col("window_start"),
            {"active_users": WINDOW_TTL_SECONDS},
        )

    def _publish_sales(self, counts_df: DataFrame) -> None:
        sales_columns = {
            "revenue_last_minute": col("amount").cast(TOTAL),
            "avg_order_value": rounded_ratio("amount", "priced"),
        }
        minute_sales_df = filter_by_dimension(counts_df, "minute").withColumns(
            sales_columns
        )
        self._sales_writer.publish(
            minute_sales_df,
            col("last_at"),
            dict.fromkeys(sales_columns, WINDOW_TTL_SECONDS),
        )

        products_df = filter_by_dimension(counts_df, "product").select(
            "product.*", "events"
        )
        top_products_json = to_ranked_json_array(
            get_top_n(
                products_df,
                build_rank_order("events", *_PRODUCT_COLUMNS),
                TOP_LIST_LENGTH,
            ),
            name="product_name",
            count="events",
            id="product_id",
            category="product_category",
        )
        top_products_df = counts_df.agg(F.max("last_at").alias("last_at")).withColumn(
            "top_products", top_products_json
        )
        self._sales_writer.publish(
            top_products_df, col("last_at"), {"top_products": None}
        )


def _broker_minute() -> Column:
    return period_start("broker_ts", MINUTE)


def _decoded_event_type() -> Column:
    return when(col("decoded"), coalesce_unknown("event_type"))


def _get_event_type_counts(counts_df: DataFrame) -> DataFrame:
    return (
        filter_by_dimension(counts_df, "type")
        .select("type", "events")
        .toDF("event_type", "event_count")
    )
