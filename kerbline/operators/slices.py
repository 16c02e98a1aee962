"""Window operations over ordered groups that are split into slices across many tasks.

Slices come from a single shuffle (see ``cuts``) or from the input splits of sorted files. In both cases the next row is
computed within each slice, and only per-slice summaries are exchanged. The result is equivalent to a single window
over the whole group. Nulls sort first, and null keys form a group like any other.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbline.operators.cuts import Cuts
from kerbline.operators.sorted_files import link_strands, link_within_splits

# Maximum number of input files for which split boundaries are broadcast. Each split contributes two small rows.
MAX_BROADCAST_FILES = 100_000


@dataclass(frozen=True)
class Measure:
    """A per-row expression (``term``), with functions to ``aggregate`` it per slice and ``combine`` partial results."""

    term: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(term: Column) -> Measure:
    """Build a measure that sums an integer column or counts true values. It is 0 if all values are null."""
    return Measure(
        term.cast("bigint"),
        F.sum,
        combine=lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )


def least(term: Column) -> Measure:
    """Build a measure that takes the minimum. It is null if all values are null."""
    return Measure(term, F.min, combine=F.least)


def join_by_slice(
    rows: DataFrame, per_slice: DataFrame, keys: Sequence[str], is_small: bool = True
) -> DataFrame:
    """Left join a table with at most one row per slice onto ``rows``. The join is null-safe on ``keys``."""
    group_key = F.struct(*keys).alias("_group")
    per_slice = per_slice.select("*", group_key).drop(*keys)
    per_slice = F.broadcast(per_slice) if is_small else per_slice
    return (
        rows.select("*", group_key)
        .join(per_slice, ["_group", "_slice"], "left")
        .drop("_group")
    )


class Slices(ABC):
    """Base class for ordered groups that are split into slices.

    ``rows`` has the ``keys`` and ``order`` columns, ``copies``, and these columns computed within each ``_slice``:
    ``next``, the ``order`` columns of the following row; ``_index``, the row number of the row's last copy; and
    ``_opens`` and ``_closes``, which flag the first and last row where the group may continue in another slice.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.rows = rows
        self.keys = tuple(keys)
        self.order = tuple(order)

    @abstractmethod
    def linked(self) -> DataFrame:
        """Return each row with the ``next`` row in its whole group and the 1-based ``position`` of its last copy."""

    def each_copy(self) -> DataFrame:
        """Like :meth:`linked`, but with one row per copy."""
        return self.linked()

    def followed(self) -> DataFrame:
        """Like :meth:`linked`, but without positions."""
        return self.linked().select(*self.keys, *self.order, "next")

    @abstractmethod
    def measure(self, by: Sequence[str], **measures: Measure) -> DataFrame:
        """Aggregate expressions over each row and its ``next`` row in one pass, grouped by a subset of the keys.

        A row may represent several ``copies``, in which case ``next`` is the row after the last copy.
        """

    def _summaries(self, rows: DataFrame, measures: dict[str, Measure]) -> DataFrame:
        """Summarise each slice: its first row (``_first``), its last row, and partial aggregates excluding the last."""

        def boundary_values(flag: str, *names: str) -> list[Column]:
            return [
                F.max(F.when(F.col(flag), F.col(name))).alias(name) for name in names
            ]

        return rows.groupBy("_slice", *self.keys).agg(
            F.struct(*boundary_values("_opens", *self.order)).alias("_first"),
            *boundary_values("_closes", *self.order, "copies", "_index"),
            *(F.max(flag).alias(flag) for flag in ("_opens", "_closes")),
            *(
                m.aggregate(F.when(~F.col("_closes"), m.term)).alias(f"_{name}")
                for name, m in measures.items()
            ),
        )

    def _in_slice_order(self) -> WindowSpec:
        """Return a window over each group's summaries, in slice order.

        Slices with equal boundaries contain only copies of one row, so their relative order does not matter.
        """
        sort_keys = (
            F.isnotnull("_slice"),
            "_opens",
            ~F.col("_closes"),
            "_first",
            *self.order,
        )
        return Window.partitionBy(*self.keys).orderBy(*sort_keys, "_slice")

    def _with_next_opening(self, summaries: DataFrame) -> DataFrame:
        return summaries.withColumn(
            "next", F.lead("_first").over(self._in_slice_order())
        )

    def _merged(
        self, summaries: DataFrame, by: Sequence[str], measures: dict[str, Measure]
    ) -> DataFrame:
        """Merge partial aggregates, adding the term for each slice's last row and the next slice's first row."""
        aggregates = (
            m.combine(
                m.aggregate(f"_{name}"), m.aggregate(F.when(F.col("_closes"), m.term))
            ).alias(name)
            for name, m in measures.items()
        )
        return self._with_next_opening(summaries).groupBy(*by).agg(*aggregates)

    def _stitched(
        self, summaries: DataFrame, window: WindowSpec, is_small: bool
    ) -> DataFrame:
        """Fill ``next`` from the next slice's ``_first`` row, and offset ``position`` by earlier slices' row counts."""
        offset = (
            F.sum("_index")
            .over(window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_before")
        )
        boundaries = summaries.select(
            "_slice",
            *self.keys,
            offset,
            F.lead("_first").over(window).alias("_following"),
        )
        return join_by_slice(self.rows, boundaries, self.keys, is_small).withColumns(
            {
                "next": F.coalesce("next", "_following"),
                "position": F.col("_index") + F.zeroifnull("_before"),
            }
        )


class ShuffledSlices(Slices):
    """Slices built from unsorted rows with a single shuffle. At most two summaries per cut are broadcast."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sample: DataFrame | None = None,
    ):
        self.cuts = cuts = Cuts.of(rows, keys, order, sample)
        self._dealt = cuts.deal(rows)
        index = F.sum("copies").over(
            cuts.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        windowed = self._dealt.withColumns(
            {"next": F.lead(F.struct(*cuts.order)).over(cuts.window), "_index": index}
        )
        flags = {
            "_opens": F.expr("_is_cut AND _index = copies"),
            "_closes": F.expr("_is_cut AND next IS NULL"),
        }
        super().__init__(windowed.withColumns(flags), cuts.keys, cuts.order)

    def linked(self) -> DataFrame:
        if not self.cuts.count:
            return self.rows.withColumn("position", F.col("_index"))
        aggregates = F.min(F.struct(*self.order)).alias("_first"), F.sum(
            "copies"
        ).alias("_index")
        summaries = (
            self._dealt.filter("_is_cut").groupBy("_slice", *self.keys).agg(*aggregates)
        )
        return self._stitched(
            summaries, Window.partitionBy(*self.keys).orderBy("_slice"), is_small=True
        )

    def each_copy(self) -> DataFrame:
        remaining = F.col("_later_copies")
        next_row = F.when(remaining > 0, F.struct(*self.order)).otherwise(F.col("next"))
        return self.cuts.expand(self.linked()).withColumns(
            {"next": next_row, "position": F.col("position") - remaining}
        )

    def measure(self, by: Sequence[str], **measures: Measure) -> DataFrame:
        if self.cuts.count:
            return self._merged(
                self._summaries(self.rows, measures).repartition(*by), by, measures
            )
        aggregates = (
            m.combine(m.aggregate(m.term), F.lit(None)).alias(name)
            for name, m in measures.items()
        )
        return self.rows.groupBy(*by).agg(*aggregates)


class StoredSlices(Slices):
    """Slices read directly from non-overlapping files sorted by ``keys`` and ``order``, without shuffling the rows.

    ``interleaved_keys`` split each group into subgroups whose rows are interleaved in the files. See
    :func:`link_strands` for details on these and on ``has_recurring_runs``.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        interleaved_keys: Sequence[str] = (),
        has_recurring_runs: bool = False,
    ):
        self._scan = rows
        self._has_two_ends_per_split = not (interleaved_keys or has_recurring_runs)
        if self._has_two_ends_per_split:
            linked_rows = link_within_splits(rows, keys, order)
        else:
            linked_rows = link_strands(
                rows, keys, interleaved_keys, order, has_recurring_runs
            )
        subgroup_order = [name for name in order if name not in interleaved_keys]
        super().__init__(
            linked_rows.withColumn("copies", F.lit(1)),
            [*keys, *interleaved_keys],
            subgroup_order,
        )

    def _ends(self) -> DataFrame:
        return self._summaries(
            self.rows.filter("_opens OR _closes").repartition(*self.keys), {}
        )

    def linked(self) -> DataFrame:
        is_small = (
            self._has_two_ends_per_split
            and len(self._scan.inputFiles()) <= MAX_BROADCAST_FILES
        )
        return self._stitched(self._ends(), self._in_slice_order(), is_small)

    def followed(self) -> DataFrame:
        """Take each slice's last row from the boundary summaries, avoiding a join however many boundaries there are."""
        columns = *self.keys, *self.order, "next"
        last_rows = self._with_next_opening(self._ends()).filter("_closes")
        return (
            self.rows.filter("NOT _closes")
            .select(*columns)
            .unionByName(last_rows.select(*columns))
        )

    def measure(self, by: Sequence[str], **measures: Measure) -> DataFrame:
        """Aggregate non-boundary rows directly, regardless of slice. Terms must not reference keys outside ``by``."""
        extra_keys = [name for name in ("_slice", *self.keys) if name not in by]
        boundary_keys = {
            name: F.when(F.expr("_opens OR _closes"), F.col(name))
            for name in extra_keys
        }
        summaries = self._summaries(self.rows.withColumns(boundary_keys), measures)
        # Interleaved subgroups may have too many boundary rows for one task, so shuffle by the full key, then aggregate.
        return self._merged(
            summaries.repartition(*by) if self._has_two_ends_per_split else summaries,
            by,
            measures,
        )
