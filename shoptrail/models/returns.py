"""Predict which users will return in the coming week."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    datediff,
    explode,
    log,
    log1p,
    when,
)

from shoptrail.functions.clock import WEEK, timestamp_lit, shift_timestamp, utc_date
from shoptrail.functions.columns import any_row, last_by
from shoptrail.models.classifier import with_probability
from shoptrail.operators.selection import filter_time_range, filter_has_user
from shoptrail.operators.sessions import EVENT_ORDER
from shoptrail.runtime import checkpoint_reliably


def predict_returns(
    history: DataFrame,
    cutoff: datetime,
    horizon: timedelta = WEEK,
    num_train_cutoffs: int = 2,
) -> DataFrame:
    """Predict the probability that each user seen before ``cutoff`` returns within ``horizon``.

    The model trains on ``num_train_cutoffs`` earlier cutoffs, one horizon apart, whose labels are
    all known before ``cutoff``. ``returned`` is the observed outcome, for evaluation only.
    """
    snapshot_times = [
        timestamp_lit(cutoff - lag * horizon) for lag in range(num_train_cutoffs + 1)
    ]
    snapshot_time = col("moment")
    is_past = col("ts") < snapshot_time

    def when_past(column: str) -> Column:
        return when(is_past, col(column))

    snapshots = checkpoint_reliably(
        filter_has_user(filter_time_range(history, end=cutoff + horizon))
        .withColumn("moment", explode(array(*snapshot_times)))
        .filter(col("ts") < shift_timestamp(snapshot_time, horizon))
        .groupBy("user_id", "moment")
        .agg(
            count_distinct(when_past("session_id")).alias("past_sessions"),
            datediff(utc_date(snapshot_time), utc_date(F.max(when_past("ts")))).alias(
                "idle_days"
            ),
            any_row(~is_past).alias("returned"),
            last_by("user_segment", *EVENT_ORDER, where=is_past).alias("segment"),
        )
        .filter(col("past_sessions") > 0)
        .withColumns({"habit": log("past_sessions"), "lapse": log1p("idle_days")})
    )
    features = ("habit", "lapse", "segment")
    is_current = snapshot_time == snapshot_times[0]
    scoring_df = snapshots.filter(is_current)
    train_df = snapshots.filter(~is_current)
    scored = with_probability(
        scoring_df, train_df, features, "returned", "return_probability"
    )
    return scored.drop("moment", *features)
