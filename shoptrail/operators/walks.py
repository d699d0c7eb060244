"""Random walk models of the clickstream: product PageRank and purchase probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, when

from shoptrail.functions.arithmetic import coalesce_zero, safe_divide, sum_or_zero
from shoptrail.functions.columns import stack_rows
from shoptrail.functions.events import is_event_type
from shoptrail.operators import fixed_point, sequences
from shoptrail.operators.selection import (
    filter_by_event_type,
    filter_has_product,
    filter_has_session,
)
from shoptrail.operators.sequences import SkewAwareWindow
from shoptrail.operators.sessions import EVENT_ORDER
from shoptrail.runtime import checkpoint_reliably
from shoptrail.schemas import PRODUCT_VIEW, PURCHASE


def count_product_transitions(product_events: DataFrame) -> DataFrame:
    """Count product-to-product transitions within sessions. ``source`` is null at session start."""
    events = product_events.select(
        "session_id", *EVENT_ORDER, col("product_id").alias("target")
    )
    session_window = SkewAwareWindow.of(events, ["session_id"], EVENT_ORDER)
    transitions = session_window.before(source=sequences.last_aggregator("target")).rows
    return checkpoint_reliably(transitions.groupBy("source", "target").count())


def compute_product_pagerank(
    history: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Compute PageRank over transitions between consecutively viewed products in a session.

    Dangling nodes (products with no outgoing edges) teleport uniformly, like the damping jump.
    Their teleports only scale the solution, so they are omitted from the linear system and the
    scores are normalised at the end.
    """
    transitions = count_product_transitions(
        filter_has_product(
            filter_has_session(filter_by_event_type(history, PRODUCT_VIEW))
        )
    )
    is_edge = col("source") != col("target")
    weight = when(is_edge, col("count"))
    null_weight = lit(None).cast("bigint")
    endpoints = stack_rows(
        [("target", weight, null_weight), ("source", null_weight, weight)]
    )
    products = checkpoint_reliably(
        filter_has_product(
            transitions.select(endpoints.alias("product_id", "arrivals", "departures"))
        )
        .groupBy("product_id")
        .agg(
            sum_or_zero("arrivals").alias("in_weight"),
            sum_or_zero("departures").alias("out_weight"),
        )
    )
    transition_matrix = (
        transitions.filter(is_edge)
        .join(products.withColumnRenamed("product_id", "source"), "source")
        .select(
            "source",
            "target",
            (damping * safe_divide("count", "out_weight")).alias("share"),
        )
    )
    teleport_vector = products.select(
        col("product_id").alias("node"), lit(1.0).alias("value")
    )
    raw_scores = fixed_point.solve(transition_matrix, teleport_vector, tolerance).toDF(
        "product_id", "visits"
    )
    score = col("visits") / raw_scores.agg(F.sum("visits")).scalar()
    return products.join(
        raw_scores.select("product_id", score.alias("score")), "product_id"
    )


def compute_purchase_probabilities(
    history: DataFrame, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the probability of reaching a purchase from each (event type, product) state.

    Sessions are modelled as an absorbing Markov chain with transition probabilities proportional
    to observed counts. Absorption occurs at the first purchase or at the end of the session.
    Self-loops do not affect absorption probabilities, so they are removed before solving.
    """
    transitions = checkpoint_reliably(_count_transitions_before_purchase(history))
    is_purchase = col("target.event_type") == PURCHASE
    count = col("count")
    incoming = transitions.filter(~is_purchase).select(
        col("target").alias("node"), count.alias("visits")
    )
    outgoing = transitions.filter(col("source").isNotNull()).select(
        col("source").alias("node"),
        count.alias("onward"),
        when(is_purchase, count).alias("direct_purchases"),
        when(col("source") == col("target"), count).alias("stays"),
    )
    state_counts = incoming.unionByName(outgoing, allowMissingColumns=True)
    states = checkpoint_reliably(
        state_counts.groupBy("node").agg(
            *(sum_or_zero(name).alias(name) for name in state_counts.columns[1:])
        )
    )

    departures = col("visits") - col("stays")
    # A state's probability depends on its successors, so reverse the edges to propagate backwards.
    transition_matrix = (
        transitions.filter(~is_purchase & (col("source") != col("target")))
        .join(states, col("source") == col("node"))
        .select("target", "source", safe_divide(count, departures))
        .toDF("source", "target", "share")
    )
    direct_probabilities = states.select(
        "node", safe_divide("direct_purchases", departures).alias("value")
    )
    probabilities = fixed_point.solve(
        transition_matrix, direct_probabilities, tolerance
    )
    return states.join(probabilities, "node", "left").select(
        "node.*",
        "visits",
        "direct_purchases",
        (col("visits") - col("onward")).alias("direct_exits"),
        least(coalesce_zero("value"), lit(1.0)).alias("purchase_chance"),
    )


def _count_transitions_before_purchase(history: DataFrame) -> DataFrame:
    """Count initial states and state transitions through each session's first purchase."""
    state = struct("event_type", coalesce("product_id", lit("")).alias("product_id"))
    events = filter_has_session(history).select(
        "session_id", *EVENT_ORDER, "event_type", state.alias("target")
    )
    transitions = SkewAwareWindow.of(events, ["session_id"], EVENT_ORDER).before(
        source=sequences.last_aggregator("target"),
        purchases=sequences.count(is_event_type(PURCHASE)),
    )
    return (
        transitions.rows.filter(coalesce_zero("purchases") == 0)
        .groupBy("source", "target")
        .count()
    )
