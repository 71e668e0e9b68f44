"""Window functions over skewed groups that may be too large for one task.

A window processes each group in a single task. Most groups fit and use a regular window. Oversized
groups are separated and range-partitioned into slices. Each slice is windowed independently, and the
state it needs from other slices (their total or last row) is joined in from a summary table with one row
per slice. Slice boundaries are sampled and affect only load balancing: every row is processed, and the
result is the same for any boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallydock.operators.hot_keys import ROWS_PER_TASK, find_hot_keys, get_task_capacity
from tallydock.operators.joins import join_lookup
from tallydock.workspace import materialize

# Number of slice boundaries to sample per task's worth of rows.
_BOUNDARIES_PER_TASK = 4

# Limits the expected sample size, so larger inputs get larger slices rather than more of them.
_TARGET_BOUNDARIES = 50_000

# Maximum slice count for broadcasting tables that have one row or value per slice.
_MAX_BROADCAST_SLICES = 4 * _TARGET_BOUNDARIES

_SLICE_KEYS = ["_slice", "_group"]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` (null-safe) and sorted within each group by ``order``.

    Each transformation adds a column or filters rows and returns a new instance; call ``rows()`` for the
    result. The ``order`` columns must be non-null and uniquely identify a row within its group.

    Attributes:
        small: rows of the groups that fit in one task.
        large: rows of the oversized groups, tagged with group and slice ids; None if there are none.
        slices: total number of slices across the oversized groups.
    """

    keys: tuple[str, ...]
    order: tuple[Column | str, ...]
    small: DataFrame
    large: DataFrame | None = None
    slices: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        then_by: Sequence[Column | str] = (),
        sized_by: DataFrame | None = None,
        rows_per_task: int = ROWS_PER_TASK,
        copies_share: Sequence[str] = (),
    ) -> OrderedGroups:
        """Estimate group sizes and split oversized groups into slices.

        Args:
            order: ascending sort columns used to range-partition a group.
            then_by: tie-breakers for rows with equal ``order`` values.
            sized_by: a cheaper DataFrame with the ``keys`` and ``order`` columns to sample instead of
                ``df``; for example, responses before their bodies are parsed.
            rows_per_task: how many rows one task can handle, counted in ``sized_by`` if given.
            copies_share: if given, deduplicate each group on these columns. They must be the columns
                that the rows are sorted by.
        """
        groups = cls(tuple(keys), (*order, *then_by), df)
        capacity = get_task_capacity(df.sparkSession, rows_per_task)
        boundaries = _compute_slice_boundaries(
            df if sized_by is None else sized_by, keys, order, capacity
        )
        if boundaries is not None:
            groups = groups._with_large_apart(boundaries, order, copies_share)
        return groups._without_small_copies(copies_share) if copies_share else groups

    def rows(self) -> DataFrame:
        """Return the rows of all groups, including any added columns."""
        return (
            self.small
            if self.large is None
            else self.small.unionByName(self.large.drop(*_SLICE_KEYS))
        )

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter rows by ``condition``; subsequent steps see only the matching rows."""
        large = None if self.large is None else self.large.where(condition)
        return replace(self, small=self.small.where(condition), large=large)

    def with_position(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        return self.with_running_sum(name, F.lit(1))

    def with_running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the running sum of ``value``, including the current row. ``value`` must be non-null."""
        return self._with_running(
            name,
            value,
            F.sum,
            lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
        )

    def with_running_max(self, name: str, value: Column) -> OrderedGroups:
        """Add the running maximum of ``value``, including the current row and ignoring nulls."""
        return self._with_running(name, value, F.max, F.greatest)

    def with_group_min(self, name: str, value: Column) -> OrderedGroups:
        """Add the minimum of ``value`` over the whole group, ignoring nulls."""
        group_window = self._window(self.keys).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        small = self.small.withColumn(name, F.min(value).over(group_window))
        if self.large is None:
            return replace(self, small=small)
        group_mins = materialize(
            self.large.groupBy("_group").agg(F.min(value).alias(name)), "carried"
        )
        return replace(
            self,
            small=small,
            large=self.large.join(
                _broadcast_if_small(group_mins, self.slices), "_group"
            ),
        )

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the previous row's ``value`` (lag), or null for a group's first row. ``value`` must be non-null."""
        return self._with_neighbour(name, value, F.lag, F.lead)

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the next row's ``value`` (lead), or null for a group's last row. ``value`` must be non-null."""
        return self._with_neighbour(name, value, F.lead, F.lag)

    def _with_large_apart(
        self, boundaries: DataFrame, order: Sequence[str], copies_share: Sequence[str]
    ) -> OrderedGroups:
        """Move the groups listed in ``boundaries`` from ``small`` to ``large``."""
        num_slices = boundaries.agg(F.sum(F.size("_cuts") + 1)).first()[0]
        if not num_slices:
            return self
        boundaries = _broadcast_if_small(boundaries, num_slices)
        small = join_lookup(
            self.small, boundaries, self.keys, "left_anti", nulls_match=True
        )
        large = join_lookup(
            self.small, boundaries, self.keys, "left_semi", nulls_match=True
        )
        if copies_share:
            # Duplicates cannot be split across slices, so drop them before shuffling by slice.
            large = large.dropDuplicates([*self.keys, *copies_share])
        large = materialize(
            _with_slices(large, self.keys, order, boundaries, num_slices),
            "large-groups",
        )
        return replace(self, small=small, large=large, slices=num_slices)

    def _without_small_copies(self, copies_share: Sequence[str]) -> OrderedGroups:
        """Deduplicate the small groups. Duplicates are adjacent in the window, so no extra shuffle is needed."""
        dedup_key = F.struct(*copies_share)
        is_duplicate = dedup_key.eqNullSafe(
            F.lag(dedup_key).over(self._window(self.keys))
        )
        return replace(
            self,
            small=self.small.withColumn("_is_copy", is_duplicate)
            .where("NOT _is_copy")
            .drop("_is_copy"),
        )

    def _with_running(
        self, name: str, value: Column, agg_fn: Callable, combine: Callable
    ) -> OrderedGroups:
        def cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
            return window.rowsBetween(Window.unboundedPreceding, end)

        return self._with_column(
            name,
            inside=lambda row_window: agg_fn(value).over(
                cumulative_frame(row_window, 0)
            ),
            summarise=lambda large: large.groupBy(*_SLICE_KEYS).agg(
                agg_fn(value).alias("_summary")
            ),
            across=lambda summary_window: agg_fn("_summary").over(
                cumulative_frame(summary_window, -1)
            ),
            combine=combine,
        )

    def _with_neighbour(
        self, name: str, value: Column, offset_fn: Callable, reverse_offset_fn: Callable
    ) -> OrderedGroups:
        def get_boundary_values(large: DataFrame) -> DataFrame:
            is_boundary = (
                reverse_offset_fn(F.lit(True)).over(self._window(_SLICE_KEYS)).isNull()
            )
            return large.select(
                *_SLICE_KEYS, value.alias("_summary"), is_boundary.alias("_at_edge")
            ).where("_at_edge")

        return self._with_column(
            name,
            inside=lambda row_window: offset_fn(value).over(row_window),
            summarise=get_boundary_values,
            across=lambda summary_window: offset_fn("_summary").over(summary_window),
            combine=F.coalesce,
        )

    def _with_column(
        self,
        name: str,
        inside: Callable[[WindowSpec], Column],
        summarise: Callable[[DataFrame], DataFrame],
        across: Callable[[WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Apply ``inside`` per small group or slice; for slices, combine it with ``across`` over the slice summaries."""
        small = self.small.withColumn(name, inside(self._window(self.keys)))
        if self.large is None:
            return replace(self, small=small)
        cross_slice_value = across(Window.partitionBy("_group").orderBy("_slice"))
        slice_state = materialize(
            summarise(self.large).select(
                *_SLICE_KEYS, cross_slice_value.alias("_carried")
            ),
            "carried",
        )
        large = (
            self.large.join(
                _broadcast_if_small(slice_state, self.slices), _SLICE_KEYS, "left"
            )
            .withColumn(
                name, combine(inside(self._window(_SLICE_KEYS)), F.col("_carried"))
            )
            .drop("_carried")
        )
        return replace(self, small=small, large=large)

    def _window(self, keys: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(*self.order)


def _broadcast_if_small(df: DataFrame, num_slices: int) -> DataFrame:
    return F.broadcast(df) if num_slices <= _MAX_BROADCAST_SLICES else df


def _compute_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rows_per_task: int
) -> DataFrame | None:
    """Return each oversized group's keys, ``_group`` id and sorted boundaries (``_cuts``); None if no key is hot."""
    hot_row_count = sum(
        key.estimated_rows for key in find_hot_keys(df, keys, rows_per_task)
    )
    if not hot_row_count:
        return None
    boundaries = (
        df.select(*keys, F.struct(*order).alias("_cut"))
        .sample(
            min(
                1.0,
                _BOUNDARIES_PER_TASK / rows_per_task,
                _TARGET_BOUNDARIES / hot_row_count,
            ),
            seed=0,
        )
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
        .where(F.size("_cuts") >= _BOUNDARIES_PER_TASK)
    )
    # Materialize so that every task and retry sees the same boundaries and group ids.
    return materialize(
        boundaries.withColumn("_group", F.monotonically_increasing_id()), "cut-points"
    )


def _with_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: DataFrame,
    num_slices: int,
) -> DataFrame:
    """Add ``_group`` and ``_slice``, the count of the group's boundaries at or before the row."""
    sort_key = F.struct(*order)
    sliced = join_lookup(df, boundaries, keys, "inner", nulls_match=True).withColumn(
        "_slice", F.lit(0)
    )
    # Binary search, unrolled to stay within whole-stage codegen.
    for power in reversed(range(num_slices.bit_length())):
        candidate_slice = F.col("_slice") + (1 << power)
        should_advance = F.get("_cuts", candidate_slice - 1) <= sort_key
        sliced = sliced.withColumn(
            "_slice", F.when(should_advance, candidate_slice).otherwise(F.col("_slice"))
        )
    return sliced.drop("_cuts")
