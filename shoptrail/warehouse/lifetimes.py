"""Per-user lifetime totals, updated incrementally without reprocessing old events."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from shoptrail.functions.arithmetic import money_sum, sum_or_zero
from shoptrail.functions.clock import timestamp_lit
from shoptrail.operators import rollups
from shoptrail.operators.skew import salted_lookup_join
from shoptrail.runtime import broadcast_if_small, checkpoint_reliably
from shoptrail.schemas import DATE, LONG, MONEY, TEXT, TIMESTAMP, TOTAL, record
from shoptrail.sources.storage import Journal, StoragePath
from shoptrail.sources.tables import BatchLog, KeyedTable

_LIFETIME_SCHEMA = record(
    user_id=TEXT,
    cohort_date=DATE,
    last_session_date=DATE,
    total_sessions=LONG,
    total_purchases=LONG,
    lifetime_revenue=TOTAL,
    first_purchase=record(ts=TIMESTAMP, event_id=TEXT, total_amount=MONEY),
    first_load=TIMESTAMP,
    last_load=TIMESTAMP,
)
_SESSION_SCHEMA = record(user_id=TEXT, session_id=TEXT)
_LOADED_AT_COLUMN = "ingestion_timestamp"
_LOAD_TIMES = ("first_load", "last_load")
_LOAD_SCHEMA = record(ingestion_timestamp=TIMESTAMP, count=LONG)


@dataclass(frozen=True)
class LifetimeTable:
    """One row per user, plus a log of counted sessions, since a session can span loads.

    A load is the set of rows sharing an ``ingestion_timestamp``. The table tracks the processed row
    count of each load, so merges are idempotent and loads can arrive in any order.
    """

    folder: StoragePath

    @cached_property
    def _users(self) -> KeyedTable:
        return KeyedTable(self.folder / "users", _LIFETIME_SCHEMA, ["user_id"])

    @cached_property
    def _sessions(self) -> BatchLog:
        return BatchLog(self.folder / "sessions", _SESSION_SCHEMA)

    @cached_property
    def _loads(self) -> BatchLog:
        return BatchLog(self.folder / "loads", _LOAD_SCHEMA)

    def merge(self, history: DataFrame) -> None:
        """Merge unprocessed loads from the full history, upserting only the affected users.

        If a load has gained rows since it was merged, its users are recomputed from all their rows.
        """
        last_batch_id = self._users.last_step()
        attempts = Journal(self.folder / "attempts")
        committed_ids = (
            []
            if last_batch_id is None
            else attempts.notes(last_batch_id)[0]["after"] + [last_batch_id]
        )
        processed_counts = self._loads.read_batches(
            *committed_ids[-1:]
        ).withColumnRenamed("count", "taken")
        loads = (
            history.groupBy(_LOADED_AT_COLUMN)
            .count()
            .join(processed_counts, _LOADED_AT_COLUMN, "full")
        )
        loads = checkpoint_reliably(loads.fillna(0, ["count", "taken"]))
        pending_loads = loads.filter(col("count") > col("taken"))
        if pending_loads.isEmpty():
            return

        def get_load_events(selected_loads: DataFrame) -> DataFrame:
            earliest_micros = lit(
                selected_loads.agg(unix_micros(F.min(_LOADED_AT_COLUMN))).first()[0]
            ).cast(LONG)
            recent_events = history.filter(
                col(_LOADED_AT_COLUMN) >= timestamp_micros(earliest_micros)
            )
            return recent_events.join(
                broadcast_if_small(selected_loads), _LOADED_AT_COLUMN, "left_semi"
            )

        # A merge is committed only once its users are written, so each attempt gets its own batch ID.
        batch_id = attempts.append({"after": committed_ids})
        self._loads.append(
            loads.withColumn("count", greatest("count", "taken")), batch_id
        )
        events = get_load_events(pending_loads)
        sessions = events.select(*_SESSION_SCHEMA.names).distinct()
        counted_sessions = self._sessions.read_batches(*committed_ids)
        self._sessions.append(
            sessions.join(counted_sessions, _SESSION_SCHEMA.names, "left_anti"),
            batch_id,
        )
        new_sessions = self._sessions.read_batches(batch_id).withColumn(
            "total_sessions", lit(1)
        )

        stale_users = checkpoint_reliably(
            get_load_events(pending_loads.filter(col("taken") > 0))
            .select("user_id")
            .distinct()
        )
        stored_totals = self._users.read(among=events.select("user_id"))
        if not stale_users.isEmpty():
            user_history = salted_lookup_join(
                history, stale_users, ["user_id"], "left_semi"
            )
            events = salted_lookup_join(
                events, stale_users, ["user_id"], "left_anti"
            ).unionByName(user_history)
            session_counts = stored_totals.join(stale_users, "user_id").select(
                "user_id", "total_sessions"
            )
            stored_totals = stored_totals.join(
                stale_users, "user_id", "left_anti"
            ).unionByName(session_counts, True)

        increments = rollups.aggregate_user_lifetimes(events).drop("total_sessions")
        load_times = events.select(
            "user_id", *(col(_LOADED_AT_COLUMN).alias(name) for name in _LOAD_TIMES)
        )
        parts = stored_totals, increments, new_sessions, load_times
        merged = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
        totals = merged.groupBy("user_id").agg(
            *(
                F.min(name).alias(name)
                for name in ("cohort_date", "first_purchase", "first_load")
            ),
            *(F.max(name).alias(name) for name in ("last_session_date", "last_load")),
            *(
                sum_or_zero(name).alias(name)
                for name in ("total_sessions", "total_purchases")
            ),
            money_sum("lifetime_revenue").alias("lifetime_revenue"),
        )
        self._users.upsert(totals, batch_id)

    def read(self, changes_since: datetime = datetime.min) -> DataFrame:
        """Return each user's totals and ``change`` type for loads at or after ``changes_since``."""
        cutoff = timestamp_lit(changes_since)
        change_type = (
            when(col("last_load") < cutoff, "kept")
            .when(col("first_load") < cutoff, "updated")
            .otherwise("inserted")
        )
        users = rollups.flatten_first_purchase(self._users.read())
        metric_columns = users.drop("user_id", *_LOAD_TIMES).columns
        return users.select("user_id", change_type.alias("change"), *metric_columns)
