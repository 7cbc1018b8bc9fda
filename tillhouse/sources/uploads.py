"""Split a table of raw file lines into individual uploads.

An upload is the set of lines sharing an ``uploaded_at`` within a slot, the logical partition it
overwrites. Order lines have one slot per ingestion date; a snapshot feed has a single slot. Uploads
are ranked on the executors, and only one upload per slot is collected to the driver at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize


class Uploads:
    """The uploads of one feed, ordered by upload time."""

    def __init__(self, file_lines: DataFrame):
        self._lines = file_lines
        has_ingestion_date = "ingestion_date" in file_lines.columns
        self._slot = F.col("ingestion_date") if has_ingestion_date else F.lit("")
        arrival = F.unix_micros("uploaded_at").alias("arrival")
        self._uploads = file_lines.select(self._slot.alias("slot"), arrival).distinct()

    @cached_property
    def _latest(self) -> dict[str, int]:
        return dict(sorted(self._uploads.groupBy("slot").max("arrival").collect()))

    @property
    def slots(self) -> list[str]:
        """The slots that have an upload, in ascending order."""
        return list(self._latest)

    def latest(self) -> DataFrame:
        """Return the lines of the latest upload for each slot."""
        return self._lines_of(self._latest)

    def in_turn(self) -> Iterator[tuple[list[str], DataFrame]]:
        """Yield ``(slots, lines)`` batches: each slot's first upload, then its second, and so on.

        Slots are independent, so one Spark job can process a whole batch. At least one batch is
        always yielded, even if it is empty.
        """
        upload_rank = F.row_number().over(Window.partitionBy("slot").orderBy("arrival"))
        ranked_df = materialize(self._uploads.withColumn("turn", upload_rank))
        for rank in count(1):
            arrival_by_slot = dict(
                sorted(ranked_df.filter(F.col("turn") == rank).drop("turn").collect())
            )
            if not arrival_by_slot and rank > 1:
                return
            yield list(arrival_by_slot), self._lines_of(arrival_by_slot)

    def _lines_of(self, arrival_by_slot: Mapping[str, int]) -> DataFrame:
        upload_key = F.concat_ws("@", self._slot, F.unix_micros("uploaded_at"))
        exact_filter = upload_key.isin(
            [f"{slot}@{arrival}" for slot, arrival in arrival_by_slot.items()]
        )
        # Redundant with the exact filter, but simple enough to push down for file skipping.
        min_uploaded_at = F.timestamp_micros(
            F.lit(min(arrival_by_slot.values(), default=0))
        )
        pushdown_filter = self._slot.isin(list(arrival_by_slot)) & (
            F.col("uploaded_at") >= min_uploaded_at
        )
        return self._lines.filter(pushdown_filter & exact_filter)
