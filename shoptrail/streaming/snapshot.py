"""Key-value snapshot store for the dashboard: the current string value and TTL of each metric."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    create_map,
    current_timestamp,
    from_json,
    lit,
    map_entries,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
)

from shoptrail.functions.columns import last_by, stack_rows
from shoptrail.schemas import (
    METRIC_PREFIX,
    METRIC_WRITE,
    TIMESTAMP,
    TOTAL,
    concat_schemas,
    record,
)
from shoptrail.sources.storage import StoragePath
from shoptrail.sources.tables import KeyedTable, create_empty_df

# ``as_of`` is the data timestamp that a value refers to; ``metric_time`` is when it was written.
_ENTRY_SCHEMA = concat_schemas(METRIC_WRITE, record(as_of=TIMESTAMP))

Mirror = Callable[[DataFrame], None]


@dataclass(frozen=True)
class SnapshotWriter:
    """Writes one job's snapshot entries. If ``renews`` is false, unchanged ones keep their expiry."""

    table: KeyedTable
    renews: bool = True
    mirror: Mirror | None = None

    def publish(
        self, metrics_df: DataFrame, as_of: Column, ttls: Mapping[str, int | None]
    ) -> None:
        """Upsert the metric columns named in ``ttls``, each with a TTL in seconds (None: no expiry).

        The latest ``as_of`` per key is kept across incoming and stored rows, so an update to an
        older window never overwrites a newer one. All keys are updated atomically.
        """
        unpivoted = stack_rows(
            (lit(METRIC_PREFIX + name), col(name).cast("string"), lit(ttl).cast("int"))
            for name, ttl in ttls.items()
        )
        entries_df = metrics_df.select(
            unpivoted.alias("metric_key", "metric_value", "ttl_seconds"),
            unix_micros(current_timestamp()).alias("write_id"),
            current_timestamp().alias("metric_time"),
            as_of.alias("as_of"),
        )
        stored_df = self.table.read()
        if not self.renews:
            content = struct("metric_key", "metric_value", "as_of")
            stored_content_df = stored_df.select(content.alias("known"))
            entries_df = entries_df.join(
                stored_content_df, content == col("known"), "left_anti"
            )
        latest_df = _get_latest_entries(
            entries_df.unionByName(stored_df), "as_of", "write_id"
        )
        self.table.replace(latest_df, (self.table.last_step() or 0) + 1)
        if self.mirror:
            self.mirror(self.table.read())


@dataclass(frozen=True)
class Snapshot:
    """A snapshot directory shared by several jobs, with last-write-wins semantics per key.

    ``mirror`` is called with a job's entries after each publish, to replicate them elsewhere.
    """

    place: StoragePath
    mirror: Mirror | None = None

    def writer(self, job_name: str, renews: bool = True) -> SnapshotWriter:
        """Return the writer for the given job's entries."""
        table = KeyedTable(self.place / job_name, _ENTRY_SCHEMA, ["metric_key"])
        return SnapshotWriter(table, renews, self.mirror)

    def read(self) -> DataFrame:
        """Return the latest write per key, even if expired, as input for ``operators.dashboard``."""
        job_dfs = [
            self.writer(job_name).table.read() for job_name in self.place.names()
        ]
        entries_df = reduce(
            DataFrame.union, job_dfs, create_empty_df(self.place.spark, _ENTRY_SCHEMA)
        )
        return _get_latest_entries(entries_df, "write_id").select(*METRIC_WRITE.names)


def to_ranked_json_array(ranked_df: DataFrame, **fields: str) -> Column:
    """Return a scalar subquery that serializes the rows as a JSON array in rank order."""
    entry = struct(*(col(column).alias(name) for name, column in fields.items()))
    sorted_entries = sort_array(collect_list(struct("rank", entry.alias("entry"))))[
        "entry"
    ]
    return ranked_df.agg(to_json(sorted_entries)).scalar()


def flatten_snapshot_entries(entries_df: DataFrame) -> DataFrame:
    """Flatten scalar metrics, top products and event type counts into one row per value.

    The columns are metric_key, ttl_seconds, rank, name, id, category and metric_value.
    """
    key = col("metric_key")
    value = col("metric_value")
    is_list = key == METRIC_PREFIX + "top_products"
    is_map = key == METRIC_PREFIX + "event_types"
    items = (
        when(is_list, from_json(value, "array<map<string, string>>"))
        .when(is_map, _to_name_count_entries(from_json(value, "map<string, string>")))
        .otherwise(array(create_map(lit("count"), value)))
    )
    return entries_df.select("*", posexplode(items).alias("place", "item")).select(
        "metric_key",
        "ttl_seconds",
        when(is_list, col("place") + 1).alias("rank"),
        "item.name",
        "item.id",
        "item.category",
        col("item.count").cast(TOTAL).alias("metric_value"),
    )


def _to_name_count_entries(counts: Column) -> Column:
    return transform(
        map_entries(counts),
        lambda entry: create_map(
            lit("name"), entry["key"], lit("count"), entry["value"]
        ),
    )


def _get_latest_entries(entries_df: DataFrame, *order_by: str) -> DataFrame:
    latest_entry = last_by(struct(*_ENTRY_SCHEMA.names), *order_by)
    return (
        entries_df.groupBy("metric_key")
        .agg(latest_entry.alias("entry"))
        .select("entry.*")
    )
