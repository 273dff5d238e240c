"""Paged state that bounds the size of state rows for streams that must retain every entry of a key.

An event is either an ``entry`` for a key, such as an add request, or a marker that can invalidate any of the key's
entries, such as a drop timestamp. The first query maintains a count and the merged markers per key, and assigns new
entries to the key's last pages. The second query maintains the pages. A typical key has one page. A hot key has as
many as it needs, spread across tasks, and a full page is updated again only when a marker changes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortframe.scaling.joins import lookup_join
from cohortframe.scaling.scratch import materialize

ENTRY = "entry"
PAGE = "page"

# Average number of entries in a full page. Checkpoints store page numbers, so changing this invalidates them.
PAGE_ENTRIES = 64


@dataclass(frozen=True)
class PagedStateSpec:
    """The grouping ``keys`` of paged state, and ``marks``, which maps each marker column to ``min`` or ``max``."""

    keys: Sequence[str]
    marks: Mapping[str, Callable[[Column], Column]]

    def changes(self, events: DataFrame, new_entries: DataFrame) -> DataFrame:
        """Build the input to ``deal``: the union of a batch's markers, first-seen entries and per-key running totals."""
        totals = events.groupBy(*self.keys).agg(
            F.count(ENTRY).alias("n_seen"), *self._merged()
        )
        markers = events.where(F.col(ENTRY).isNull())
        return markers.unionByName(new_entries, allowMissingColumns=True).unionByName(
            totals, allowMissingColumns=True
        )

    def deal(self, changes: DataFrame) -> DataFrame:
        """Assign each new entry a ``page`` and replicate the key's markers to those pages, or to all if a marker changed.

        New entries are hashed into the key's last slots, which avoids numbering them in a single task and keeps the
        assignment deterministic when a batch is replayed.
        """
        changes = materialize(changes)
        n_seen = F.col("n_seen")
        n_new = F.col("n_new")
        is_event = n_seen.isNull()
        marker_changed_flags = (
            agg_fn(F.when(is_event, F.col(name))) == agg_fn(F.col(name))
            for name, agg_fn in self.marks.items()
        )
        totals = changes.groupBy(*self.keys).agg(
            F.max(n_seen).alias("n_seen"),
            F.count(ENTRY).alias("n_new"),
            reduce(or_, marker_changed_flags).alias("has_moved"),
            *self._merged(),
        )
        last_page = _page_number(F.greatest(n_seen - 1, F.lit(0)))
        first_page = F.when(F.col("has_moved"), 0).otherwise(
            F.least(_page_number(n_seen - n_new), last_page)
        )
        markers = totals.select(
            *self.keys,
            *self.marks,
            F.explode(F.sequence(first_page, last_page)).alias(PAGE),
        )

        hot_keys = materialize(
            totals.where((n_seen > PAGE_ENTRIES) & (n_new > 0)).select(
                *self.keys, n_seen, n_new
            )
        )
        entries = lookup_join(
            changes.where(F.col(ENTRY).isNotNull()).select(*self.keys, ENTRY),
            hot_keys,
            [*self.keys],
        )
        slot = F.zeroifnull(n_seen - 1 - F.pmod(F.xxhash64(ENTRY), n_new))
        paged_entries = entries.select(
            *self.keys, ENTRY, _page_number(slot).alias(PAGE)
        )
        return paged_entries.unionByName(markers, allowMissingColumns=True)

    def dealt_schema(self, events: DataFrame) -> StructType:
        """Return the output schema of ``deal``."""
        return events.select(
            *self.keys, ENTRY, *self.marks, F.lit(0).cast("long").alias(PAGE)
        ).schema

    def gather(self, paged_df: DataFrame) -> DataFrame:
        """Aggregate the ``entries`` and markers per key and ``page``. Duplicate input rows have no effect."""
        return paged_df.groupBy(*self.keys, PAGE).agg(
            F.collect_set(ENTRY).alias("entries"), *self._merged()
        )

    def _merged(self) -> list[Column]:
        return [agg_fn(F.col(name)).alias(name) for name, agg_fn in self.marks.items()]


def _page_number(slot: Column) -> Column:
    return F.floor(slot / PAGE_ENTRIES)
