"""Table definitions and catalog registration for the warehouse's history table and six marts."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from shoptrail.schemas import (
    BOOLEAN,
    DATE,
    INT,
    LONG,
    MONEY,
    TEXT,
    TIMESTAMP,
    TOTAL,
    record,
)
from shoptrail.sources.storage import StoragePath
from shoptrail.sources.tables import ParquetTable
from shoptrail.warehouse.history import STORED_HISTORY_SCHEMA
from shoptrail.warehouse.views import FUNNEL_FUNCTION, VIEWS, create_views


class TableLayout(NamedTuple):
    """A table's storage layout. Sorting within files enables data skipping on Parquet statistics."""

    dated_by: str | None
    sorted_by: tuple[str, ...]
    schema: StructType


def _count_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, LONG)


def _decimal_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, TOTAL)


_PRODUCT_FIELDS = {"product_id": TEXT, "product_name": TEXT, "product_category": TEXT}

MARTS = {
    "daily_user_metrics": TableLayout(
        "metric_date",
        ("user_id",),
        record(
            metric_date=DATE,
            user_id=TEXT,
            **_count_fields(
                "session_count",
                "total_events",
                "product_views",
                "cart_adds",
                "purchases",
            ),
            total_session_duration_seconds=LONG,
            **_decimal_fields(
                "avg_session_duration_seconds", "total_revenue", "avg_order_value"
            ),
        ),
    ),
    "daily_product_metrics": TableLayout(
        "metric_date",
        ("product_id",),
        record(
            metric_date=DATE,
            **_PRODUCT_FIELDS,
            **_count_fields(
                "unique_viewers", "total_views", "cart_adds", "purchases", "units_sold"
            ),
            **_decimal_fields("total_revenue", "avg_price"),
            **_decimal_fields(
                "view_to_cart_rate", "cart_to_purchase_rate", "overall_conversion_rate"
            ),
        ),
    ),
    "user_cohorts": TableLayout(
        None,
        ("cohort_date", "user_id"),
        record(
            user_id=TEXT,
            cohort_date=DATE,
            first_purchase_date=DATE,
            first_purchase_amount=MONEY,
            total_purchases=LONG,
            lifetime_revenue=TOTAL,
            days_since_first_purchase=INT,
            total_sessions=LONG,
            last_session_date=DATE,
            is_active=BOOLEAN,
        ),
    ),
    "daily_conversion_funnel": TableLayout(
        "metric_date",
        (),
        record(
            metric_date=DATE,
            **_count_fields("total_sessions", "product_views", "cart_adds"),
            **_count_fields("checkouts_started", "purchases_completed"),
            **_decimal_fields(
                "view_rate", "cart_rate", "checkout_rate", "purchase_rate"
            ),
            **_decimal_fields(
                "view_to_cart_drop",
                "cart_to_checkout_drop",
                "checkout_to_purchase_drop",
            ),
            **_decimal_fields("total_revenue", "avg_order_value"),
        ),
    ),
    "hourly_metrics": TableLayout(
        "metric_timestamp",
        ("metric_timestamp",),
        record(
            metric_timestamp=TIMESTAMP,
            **_count_fields("total_events", "unique_users", "total_sessions"),
            **_count_fields("product_views", "cart_adds", "purchases"),
            **_decimal_fields("total_revenue", "avg_events_per_second"),
        ),
    ),
    "top_products_daily": TableLayout(
        "metric_date",
        ("rank",),
        record(
            metric_date=DATE,
            rank=INT,
            **_PRODUCT_FIELDS,
            **_count_fields("views", "purchases"),
            revenue=TOTAL,
        ),
    ),
}

HISTORY_TABLE = "raw_events"
TABLES = {
    HISTORY_TABLE: TableLayout(
        "event_date", ("event_type", "ts", "event_id"), STORED_HISTORY_SCHEMA
    )
}
TABLES |= MARTS


@dataclass(frozen=True)
class Warehouse:
    """The tables under ``location``. Set ``database`` to expose them and later writes to SQL."""

    spark: SparkSession
    location: str
    database: str | None = None

    def table(self, name: str) -> ParquetTable:
        """Return the history table or a mart, stored in a subdirectory of the same name."""
        layout = TABLES[name]
        return ParquetTable(
            StoragePath(self.spark, self.location) / name,
            layout.schema,
            layout.sorted_by,
            layout.dated_by,
            f"{self.database}.{name}" if self.database else None,
        )

    @property
    def history(self) -> ParquetTable:
        """The history table."""
        return self.table(HISTORY_TABLE)

    def create_database(self) -> None:
        """Create the database in the session catalog if it does not exist."""
        if not self.database:
            raise ValueError("Setting up the SQL names of a warehouse needs a database")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {{path}}",
            path=StoragePath(self.spark, self.location).absolute(),
        )

    def set_up(self, today: date | None = None) -> None:
        """Create the database, tables, views and funnel function without modifying stored data."""
        self.create_database()
        for name in TABLES:
            self.table(name).register()
        create_views(self.spark, self.history.catalog_name, today, self.database)

    def use(self) -> None:
        """Make unqualified SQL names in this session resolve to this warehouse.

        Spark does not accept a database qualifier on a table function, and resolves temporary views
        and functions first, so those created by ``register_temp_views`` are dropped.
        """
        self.spark.catalog.setCurrentDatabase(self.database)
        self.spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {FUNNEL_FUNCTION}")
        for name in VIEWS:
            self.spark.catalog.dropTempView(name)

    def inventory(self) -> DataFrame:
        """List every table and view with its row count, as queried through the catalog."""
        object_types = dict.fromkeys(TABLES, "table") | dict.fromkeys(VIEWS, "view")
        count_queries = (
            f"SELECT '{name}' AS object_name, '{object_type}' AS kind, count(*) AS row_count "
            f"FROM {self.database}.{name}"
            for name, object_type in object_types.items()
        )
        return self.spark.sql(" UNION ALL ".join(count_queries))
