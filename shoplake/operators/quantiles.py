"""Exact quartiles and box-plot statistics per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.joins import lookup

# Bucket width. For decimal(10,2), this gives at most 200,000 bands of at most 100,000 distinct values each.
BAND_WIDTH = 1000

# Maps each output column to its quartile number k, i.e. the k/4 quantile.
QUARTILE_NUMBERS = {"q1": 1, "median": 2, "q3": 3}


def quartiles(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Compute ``n``, ``q1``, ``median`` and ``q3`` of the non-null values per group, as exact decimals.

    Quantiles use linear interpolation. Spark's ``percentile`` holds a whole group in memory, so this
    aggregates to value counts and locates ranks in two passes: across bands (fixed-width buckets), then
    within the few bands that contain a quartile. This bounds the size of every window partition.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(F.struct(group_col).alias("group"), F.col(value_col).alias("value"))
        .agg(F.count("*").alias("n_equal"))
        # A non-nullable band stops Spark adding a null filter to one of the two branches below, so they share a shuffle.
        .withColumn(
            "band",
            F.coalesce(F.floor(F.col("value").cast("double") / BAND_WIDTH), F.lit(0)),
        )
    )
    group_window = Window.partitionBy("group")
    bands = (
        value_counts.groupBy("group", "band")
        .agg(F.sum("n_equal").alias("n_in_band"))
        .withColumn("n", F.sum("n_in_band").over(group_window))
        .withColumn(
            "below_band",
            F.sum("n_in_band").over(group_window.orderBy("band")) - F.col("n_in_band"),
        )
    )
    ranks = [
        rank
        for quartile in QUARTILE_NUMBERS.values()
        for rank in _bounding_ranks(quartile)
    ]
    quartile_bands = bands.filter(
        F.greatest(*(_contains_rank(rank, "below_band", "n_in_band") for rank in ranks))
    )

    cumulative_count = F.sum("n_equal").over(
        Window.partitionBy("group", "band").orderBy("value")
    )
    ranked_values = value_counts.join(quartile_bands, ["group", "band"]).withColumn(
        "below_value", F.col("below_band") + cumulative_count - F.col("n_equal")
    )

    def interpolate_quartile(quartile: int) -> Column:
        low, high = (
            F.max(
                F.when(_contains_rank(rank, "below_value", "n_equal"), F.col("value"))
            )
            for rank in _bounding_ranks(quartile)
        )
        fraction = ((F.col("n") - 1) * quartile % 4 / 4).cast("decimal(2,2)")
        return low + (high - low) * fraction

    return (
        ranked_values.groupBy("group", "n")
        .agg(
            *(
                interpolate_quartile(quartile).alias(name)
                for name, quartile in QUARTILE_NUMBERS.items()
            )
        )
        .select("group.*", "n", *QUARTILE_NUMBERS)
    )


def box_stats(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Compute quartiles and whiskers for each non-null group.

    Each whisker is the most extreme value within Tukey's fences, clamped so it never falls inside the box.
    """
    amounts = df.select(group_col, value_col).dropna()
    with_quartiles = lookup(
        amounts.distinct(), quartiles(amounts, value_col, group_col), group_col
    )
    inlier_value = F.when(_outlier_side(F.col(value_col)).isNull(), F.col(value_col))
    stats = with_quartiles.groupBy(group_col, "n", *QUARTILE_NUMBERS).agg(
        F.least("q1", F.min(inlier_value)).alias("whisker_low"),
        F.greatest("q3", F.max(inlier_value)).alias("whisker_high"),
    )
    return stats.select(
        group_col,
        "n",
        *(
            F.col(name).cast("double")
            for name in (*QUARTILE_NUMBERS, "whisker_low", "whisker_high")
        )
    )


def outliers(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Return the rows outside Tukey's fences for their group, with its ``q1`` and ``q3`` and the outlier ``side``."""
    non_null_df = df.dropna(subset=[group_col, value_col])
    return (
        lookup(
            non_null_df,
            quartiles(non_null_df, value_col, group_col).select(group_col, "q1", "q3"),
            group_col,
        )
        .withColumn("side", _outlier_side(F.col(value_col)))
        .filter(F.col("side").isNotNull())
        .select(
            *df.columns, F.col("q1").cast("double"), F.col("q3").cast("double"), "side"
        )
    )


def _bounding_ranks(quartile: int) -> tuple[Column, Column]:
    """Return the zero-based ranks of the two values that a quartile is interpolated between."""
    scaled_rank = (F.col("n") - 1) * quartile
    return F.shiftright(scaled_rank, 2), F.shiftright(scaled_rank + 3, 2)


def _contains_rank(rank: Column, start_col: str, count_col: str) -> Column:
    return (rank >= F.col(start_col)) & (rank < F.col(start_col) + F.col(count_col))


def _outlier_side(value: Column) -> Column:
    """Return ``low`` or ``high`` outside Tukey's fences (1.5 * IQR), else null. Decimals keep the comparison exact."""
    fence_offset = (F.col("q3") - F.col("q1")) * F.lit(1.5).cast("decimal(2,1)")
    return F.when(value < F.col("q1") - fence_offset, "low").when(
        value > F.col("q3") + fence_offset, "high"
    )
