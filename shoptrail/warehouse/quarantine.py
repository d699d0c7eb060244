"""Reprocess quarantined messages after a limit on the history table has been raised."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from shoptrail.operators import validation
from shoptrail.operators.skew import salted_lookup_join
from shoptrail.schemas import TEXT, concat_schemas, record
from shoptrail.sources.storage import Journal
from shoptrail.sources.tables import BatchLog, is_complete
from shoptrail.warehouse.history import HistoryLoader

REJECTED = "rejected"


@dataclass(frozen=True)
class Quarantine:
    """Messages rejected by a loader and not yet accepted by a reload."""

    loader: HistoryLoader

    @cached_property
    def _reloads(self) -> BatchLog:
        schema = concat_schemas(
            self.loader.quarantine.schema, record(fate=TEXT, event_id=TEXT)
        )
        return BatchLog(self.loader.folder / "reloads", schema)

    @cached_property
    def _finished(self) -> Journal:
        return Journal(self.loader.folder / "finished_reloads")

    def read(self) -> DataFrame:
        """Return the raw messages that are still invalid, with their latest rejection reason."""
        return self._held(self._batches())

    def reload(self) -> None:
        """Revalidate quarantined messages against the loader's limits and store any new events.

        To recover from a failed reload, rerun it with the same limits.
        """
        reload_id = len(self._finished)
        loader = self.loader
        plan = loader.folder / "reload_plans" / str(reload_id)
        plan = plan.write_note(
            {"batches": self._batches(), "limits": dict(loader.limits)}
        )
        if plan["limits"] != loader.limits:
            raise ValueError(
                f"First complete the reload with the limits {plan['limits']}"
            )
        validated = loader.screen(
            self._held(plan["batches"]).select(*loader.intake.schema.names)
        )
        events = loader.sort_out(validated)

        join_keys = ["event_id", loader.intake.origin]
        event_status = events.select(*join_keys, "place", "is_stored", "is_new")
        is_inserted = col("is_new") & (col("place") == struct(*loader.intake.order))
        outcome = when(col("is_stored"), "already_stored").when(is_inserted, "inserted")
        accepted = salted_lookup_join(
            validation.accepted(validated), event_status, join_keys
        ).drop(loader.intake.payload)
        outcomes = accepted.withColumn(
            "fate", outcome.otherwise("repeated")
        ).unionByName(
            validation.rejected(validated).withColumn("fate", lit(REJECTED)),
            allowMissingColumns=True,
        )
        # Write the outcomes first, or a retry would report its own events as already stored.
        self._reloads.append(outcomes, reload_id)
        loader.store(events)
        self._finished.append(plan)

    def fates(self) -> DataFrame:
        """Return each reprocessed message with its outcome (``fate``) and, if valid, ``event_id``."""
        accepted = self._reloads.read(before=len(self._finished)).filter(
            col("fate") != REJECTED
        )
        return accepted.union(self._left_by_last_reload())

    def _batches(self) -> list[int]:
        folder = self.loader.quarantine.place
        return [
            int(name.split("=")[1])
            for name in folder.names()
            if is_complete(folder / name)
        ]

    def _held(self, batch_ids: list[int]) -> DataFrame:
        new_batch_ids = set(batch_ids) - set(self._finished.last().get("batches", ()))
        new_messages = self.loader.quarantine.read_batches(*new_batch_ids)
        return new_messages.union(
            self._left_by_last_reload().select(*new_messages.columns)
        )

    def _left_by_last_reload(self) -> DataFrame:
        last_reload_ids = range(len(self._finished))[-1:]
        return self._reloads.read_batches(*last_reload_ids).filter(
            col("fate") == REJECTED
        )
