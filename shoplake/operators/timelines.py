"""As-of joins and validity periods (SCD Type 2) for values that change over time.

Both process each key's rows in time order. To avoid skew, a hot key's timeline is range-partitioned
into slices at sampled split points, and each slice is seeded with the last change before it.
"""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.constants import typed_literal
from shoplake.runtime import checkpoint_with_count, run_in_parallel, get_parallelism

SLICES_PER_TASK = 8
SAMPLES_PER_SLICE = 10
MIN_ROWS_PER_SLICE = 1000

SLICE_COLUMN = "__slice"


def as_of_join(
    events: DataFrame, changes: DataFrame, key: str, time_col: str, tie_breaker: str
) -> DataFrame:
    """Join each event to the latest change for its key at or before the event time.

    Both inputs must have the columns ``key``, ``time_col`` and ``tie_breaker``. Among changes with the same
    timestamp the highest ``tie_breaker`` wins, and a change with a null timestamp precedes all events. Events
    with no preceding change are dropped. Events are shuffled once and never duplicated.
    """
    order = [time_col, "__is_event", tie_breaker]
    values = F.struct(
        *(name for name in changes.columns if name not in (key, time_col, tie_breaker))
    )
    changes = changes.select(
        key,
        time_col,
        F.lit(False).alias("__is_event"),
        tie_breaker,
        values.alias("__change"),
    )
    (changes, n_changes), n_events = run_in_parallel(
        events.sparkSession, lambda: checkpoint_with_count(changes), events.count
    )
    timeline = changes.unionByName(
        events.withColumn("__is_event", F.lit(True)), allowMissingColumns=True
    )
    timeline = timeline.filter(F.col(key).isNotNull())

    partitioner = _TimelinePartitioner(timeline, n_changes + n_events, key, order)
    running_window = (
        Window.partitionBy(key, SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioner.label(timeline)
        .unionByName(partitioner.carry_over(changes), allowMissingColumns=True)
        .withColumn(
            "__change", F.last("__change", ignorenulls=True).over(running_window)
        )
        .filter(F.col("__is_event") & F.col("__change").isNotNull())
        .select(*events.columns, "__change.*")
    )


def value_periods(
    changes: DataFrame, key: str, time_col: str, tie_breaker: str, value_col: str
) -> DataFrame:
    """Build each key's value history with a 1-based ``version``, ``valid_from`` and an exclusive ``valid_to``.

    Changes with the same timestamp are deduplicated to the highest ``tie_breaker``. A change that repeats
    the current value, including null, does not start a new period.
    """
    deduped, n_deduped = checkpoint_with_count(
        changes.groupBy(key, time_col).agg(
            F.max_by(value_col, tie_breaker).alias(value_col)
        )
    )
    partitioner = _TimelinePartitioner(deduped, n_deduped, key, [time_col])
    slice_window = Window.partitionBy(key, SLICE_COLUMN).orderBy(time_col)
    period_starts = (
        partitioner.label(deduped)
        .unionByName(
            partitioner.carry_over(deduped).withColumn("carried", F.lit(True)),
            allowMissingColumns=True,
        )
        .withColumn(
            "same",
            F.lag(F.struct(value_col))
            .over(slice_window)
            .eqNullSafe(F.struct(value_col)),
        )
        .filter(F.col("carried").isNull() & ~F.col("same"))
    )

    key_window = Window.partitionBy(key).orderBy(SLICE_COLUMN)
    slice_boundaries = (
        period_starts.filter(partitioner.is_hot)
        .groupBy(key, SLICE_COLUMN)
        .agg(F.count("*").alias("n"), F.min(time_col).alias("first"))
        .select(
            key,
            SLICE_COLUMN,
            (F.sum("n").over(key_window) - F.col("n")).alias("n_earlier"),
            F.lead("first").over(key_window).alias("next_slice_from"),
        )
    )
    numbered = period_starts.withColumns(
        {
            "nth": F.row_number().over(slice_window),
            "next_from": F.lead(time_col).over(slice_window),
        }
    )
    return numbered.join(slice_boundaries, [key, SLICE_COLUMN], "left").select(
        key,
        (F.col("nth") + F.coalesce("n_earlier", F.lit(0))).cast("int").alias("version"),
        value_col,
        F.col(time_col).alias("valid_from"),
        F.coalesce("next_from", "next_slice_from").alias("valid_to"),
    )


class _TimelinePartitioner:
    """Range-partitions the timelines of hot keys, using a fixed number of samples per slice to pick split points."""

    def __init__(
        self, timeline: DataFrame, n_rows: int, key: str, order: Sequence[str]
    ):
        self._key, self._order = key, list(order)
        self._point = F.struct(key, *order)
        points = timeline.select(self._point.alias("point"))
        split_points = _even_split_points(points, n_rows)
        splits_per_key = Counter(point[key] for point in split_points)
        split_points = [
            point for point in split_points if splits_per_key[point[key]] > 1
        ]
        self._n_cuts = len(split_points)
        self._cuts = typed_literal(split_points, f"array<{points.dtypes[0][1]}>")
        self.is_hot = F.col(key).isin(list({point[key] for point in split_points}))

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's slice id: for hot keys, the number of split points at or before it, found by binary search."""

        def advance(offset: Column, step: Column) -> Column:
            return F.when(
                F.get(self._cuts, offset + step - 1) <= self._point, offset + step
            ).otherwise(offset)

        steps = F.lit([1 << bit for bit in range(self._n_cuts.bit_length(), -1, -1)])
        return df.withColumn(
            SLICE_COLUMN,
            F.when(self.is_hot, F.aggregate(steps, F.lit(0), advance)).otherwise(0),
        )

    def carry_over(self, df: DataFrame) -> DataFrame:
        """For each slice that starts at a split point, return a copy of its key's last row before that point."""
        row = F.struct(
            *self._order,
            *(name for name in df.columns if name not in (self._key, *self._order)),
        )
        last_rows = (
            self.label(df.filter(self.is_hot))
            .groupBy(self._key, SLICE_COLUMN)
            .agg(F.max(row).alias("row"))
        )
        splits = df.sparkSession.range(1).select(
            F.posexplode(self._cuts[self._key]).alias(SLICE_COLUMN, self._key)
        )
        latest = F.max("row").over(Window.partitionBy(self._key).orderBy(SLICE_COLUMN))
        return (
            splits.join(last_rows, [self._key, SLICE_COLUMN], "left")
            .select(
                self._key,
                (F.col(SLICE_COLUMN) + 1).alias(SLICE_COLUMN),
                latest.alias("row"),
            )
            .filter(F.col("row").isNotNull())
            .select(self._key, SLICE_COLUMN, "row.*")
        )


def _even_split_points(points: DataFrame, n_points: int) -> list[dict]:
    """Return sorted split points that divide ``points`` into slices of roughly equal size."""
    n_slices = min(
        SLICES_PER_TASK * get_parallelism(points.sparkSession),
        n_points // MIN_ROWS_PER_SLICE,
    )
    if n_slices < 2:
        return []
    lossless_options = {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "ignoreNullFields": "false",
    }
    sample = points.sample(min(1.0, SAMPLES_PER_SLICE * n_slices / n_points), seed=0)
    sorted_json = sample.agg(
        F.to_json(F.sort_array(F.collect_list("point")), lossless_options)
    ).first()[0]
    return json.loads(sorted_json)[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
