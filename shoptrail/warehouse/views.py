"""The standard reports on the history table, as SQL views and one SQL table function.

Revenue sums purchase totals and treats all other events as 0, so it is null only when there are
no values to sum. Purchase and funnel stage counts are null for a day without events.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.warehouse.history import with_event_date

_PURCHASES_SQL = "sum(if(event_type = 'purchase', 1, 0))"
_REVENUE_SQL = (
    "cast(sum(if(event_type = 'purchase', total_amount, 0)) AS decimal(18, 2))"
)

# Date filters use both event_date (partition pruning) and ts (data skipping in unpartitioned files).
VIEWS = {
    "v_today_summary": f"""
        SELECT count(DISTINCT user_id) AS active_users,
               count(DISTINCT session_id) AS total_sessions,
               count(*) AS total_events,
               {_PURCHASES_SQL} AS purchases,
               {_REVENUE_SQL} AS revenue
        FROM {{history}}
        WHERE {{is_today}}""",
    "v_last_7_days_trend": f"""
        SELECT event_date,
               count(DISTINCT user_id) AS users,
               count(DISTINCT session_id) AS sessions,
               {_PURCHASES_SQL} AS purchases,
               {_REVENUE_SQL} AS revenue
        FROM {{history}}
        WHERE {{since_a_week_ago}}
        GROUP BY event_date
        ORDER BY event_date""",
    "v_top_products": f"""
        SELECT row_number() OVER (
                   ORDER BY views DESC, product_name, product_category NULLS LAST) AS rank, *
        FROM (
            SELECT product_name, product_category, count(*) AS views,
                   {_PURCHASES_SQL} AS purchases,
                   {_REVENUE_SQL} AS revenue
            FROM {{history}}
            WHERE product_name IS NOT NULL
            GROUP BY ALL
            ORDER BY views DESC, product_name, product_category NULLS LAST
            LIMIT 20)
        ORDER BY rank""",
}

FUNNEL_FUNCTION = "calculate_conversion_rate"

_FUNNEL_SQL = """
    (funnel_date date)
    RETURNS TABLE (stage_no int, stage string, event_count bigint, conversion_rate decimal(18, 2))
    RETURN
    SELECT place + 1,
           array('Sessions', 'Views', 'Carts', 'Checkouts', 'Purchases')[place],
           events,
           if(place = 0, 100, try_divide(cast(100 * events AS decimal(24, 2)), counts[0]))
    FROM (
        SELECT array(sum(int(event_type = 'session_start')),
                     sum(int(event_type = 'product_view')),
                     sum(int(event_type = 'add_to_cart')),
                     sum(int(event_type = 'checkout_start')),
                     sum(int(event_type = 'purchase'))) AS counts
        FROM {history}
        WHERE {is_that_day})
    LATERAL VIEW posexplode(counts) AS place, events"""

_DAILY_REPORT_SQL = f"""
    SELECT event_date,
           count(*) AS events,
           count(DISTINCT user_id) AS users,
           count(DISTINCT session_id) AS sessions,
           count_if(event_type = 'session_start') AS starts,
           count_if(event_type = 'product_view') AS views,
           count_if(event_type = 'add_to_cart') AS carts,
           count_if(event_type = 'checkout_start') AS checkouts,
           count_if(event_type = 'purchase') AS purchases,
           coalesce({_REVENUE_SQL}, 0) AS revenue,
           cast(try_divide(cast(100 * purchases AS decimal(24, 2)), starts) AS decimal(18, 2))
               AS purchase_rate
    FROM {{history}}
    GROUP BY event_date
    ORDER BY event_date"""


def create_views(
    spark: SparkSession,
    history_table: str,
    today: date | None = None,
    database: str | None = None,
) -> None:
    """Create or replace the three views and the funnel function over ``history_table``.

    They are created in ``database`` if given, and are temporary otherwise. If ``today`` is not set,
    they use the current UTC date. The 7-day trend starts at midnight seven days ago and has no upper bound.
    """
    for definition in build_sql_definitions(history_table, today):
        create_or_replace_sql_object(spark, *definition, database)


def build_sql_definitions(
    history_table: str, today: date | None = None
) -> list[tuple[str, str, str]]:
    """Return the object type, name and SQL body of the three views and the funnel function."""
    views = [
        ("VIEW", name, _build_view_body(name, history_table, today)) for name in VIEWS
    ]
    return [*views, ("FUNCTION", FUNNEL_FUNCTION, _build_funnel_body(history_table))]


def register_temp_views(history: DataFrame, today: date | None = None) -> None:
    """Register all reports as temporary SQL objects over a history DataFrame."""
    create_views(history.sparkSession, _register_history_view(history), today)


def query_temp_view(
    history: DataFrame, name: str, today: date | None = None
) -> DataFrame:
    """Register the named report as a temporary view and return its rows."""
    spark = history.sparkSession
    create_or_replace_sql_object(
        spark,
        "VIEW",
        name,
        _build_view_body(name, _register_history_view(history), today),
    )
    return spark.table(name)


def query_temp_funnel(history: DataFrame, day: date) -> DataFrame:
    """Register the funnel as a temporary function and return its rows for one day."""
    spark = history.sparkSession
    create_or_replace_sql_object(
        spark,
        "FUNCTION",
        FUNNEL_FUNCTION,
        _build_funnel_body(_register_history_view(history)),
    )
    return spark.sql(f"SELECT * FROM {FUNNEL_FUNCTION}(date'{day}')")


def build_daily_report(history: DataFrame) -> DataFrame:
    """Compute summary and funnel metrics for each day in a single SQL query."""
    return history.sparkSession.sql(_DAILY_REPORT_SQL, history=with_event_date(history))


def create_or_replace_sql_object(
    spark: SparkSession,
    object_type: str,
    name: str,
    body: str,
    database: str | None = None,
) -> None:
    """Create or replace a view or function, which is temporary unless ``database`` is given."""
    target = (
        f"{object_type} {database}.{name}"
        if database
        else f"TEMPORARY {object_type} {name}"
    )
    spark.sql(f"CREATE OR REPLACE {target} {body}")


def _register_history_view(history: DataFrame) -> str:
    with_event_date(history).createOrReplaceTempView("event_history")
    return "event_history"


def _build_view_body(name: str, history_table: str, today: date | None) -> str:
    date_expr = (
        f"date'{today}'"
        if today
        else "date_from_unix_date(int(unix_seconds(now()) div 86400))"
    )
    filters = {
        "is_today": _on_date_predicate(date_expr),
        "since_a_week_ago": _since_date_predicate(f"date_sub({date_expr}, 7)"),
    }
    return "AS " + VIEWS[name].format(history=history_table, **filters)


def _build_funnel_body(history_table: str) -> str:
    return _FUNNEL_SQL.format(
        history=history_table, is_that_day=_on_date_predicate("funnel_date")
    )


def _start_of_day_sql(date_expr: str) -> str:
    return f"timestamp_seconds(unix_date({date_expr}) * 86400L)"


def _since_date_predicate(date_expr: str) -> str:
    return f"event_date >= {date_expr} AND ts >= {_start_of_day_sql(date_expr)}"


def _on_date_predicate(date_expr: str) -> str:
    return f"{_since_date_predicate(date_expr)} AND event_date <= {date_expr} AND ts < {_start_of_day_sql(f'date_add({date_expr}, 1)')}"
