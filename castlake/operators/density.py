"""Kernel density mode, histograms and per-group statistics of time offsets.

The Gaussian kernel density of each group is evaluated on a fixed grid.  A
group's samples are cut into blocks of bounded size, every block becomes one
array of partial sums over the grid, and the arrays are added up per group; so
no task holds all samples of a group, and no sample is copied for each grid
point.  The mode is then a grouped ``max`` over the sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRID_POINTS = 1200
GRID_LO = -600.0
GRID_HI = 600.0
SIGNIFICANT_DIGITS = 9
BLOCK = 2_000  # samples of a group evaluated together


def grid_value(i: Column) -> Column:
    """The i-th of ``GRID_POINTS`` evenly spaced points from GRID_LO to GRID_HI."""
    return F.lit(GRID_LO) + (i * F.lit(GRID_HI - GRID_LO)) / F.lit(float(GRID_POINTS - 1))


def rounded_significant(x: Column, digits: int = SIGNIFICANT_DIGITS) -> Column:
    """``x`` rounded to ``digits`` significant digits (as a double)."""
    return F.format_string(f"%.{digits - 1}e", x).cast("double")


def kde_mode(samples: DataFrame, key: str, value: str, out: str = "peak") -> DataFrame:
    """Mode of the Gaussian kernel density of ``value`` per ``key``.

    Bandwidth is Scott's rule, ``stddev_samp × n^(-1/5)``.  The density is
    evaluated at ``GRID_POINTS`` points over [GRID_LO, GRID_HI]; the point with
    the greatest density wins, the lowest point among values equal to
    ``SIGNIFICANT_DIGITS`` digits.  Groups with fewer than two samples or
    zero spread get null.  Returns ``key, n, out``.
    """
    stats = samples.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                                     F.stddev_samp(value).alias("__s"))
    usable = stats.where((F.col("n") >= 2) & (F.col("__s") > 0)).select(
        key, (F.col("__s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("__h"),
        F.ceil(F.col("n") / BLOCK).alias("__blocks"))
    # Equal samples count together, so that hashing the value spreads a group evenly over its blocks.
    weighed = samples.groupBy(key, F.col(value).alias("x")).agg(F.count(F.lit(1)).alias("times"))
    blocks = weighed.join(usable, key).groupBy(key, "__h", F.pmod(F.xxhash64("x"), "__blocks").alias("__block")).agg(
        F.collect_list(F.struct("x", "times")).alias("__samples"))

    def density(i: Column) -> Column:
        z = lambda sample: (grid_value(i) - sample["x"]) / F.col("__h")
        return F.aggregate("__samples", F.lit(0.0), lambda total, sample: total + sample["times"] * F.exp(-(z(sample) * z(sample)) / 2))

    partial = blocks.select(key, F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(GRID_POINTS - 1)), density)).alias("__i", "__part"))
    dens = partial.groupBy(key, "__i").agg(F.sum("__part").alias("__f"))
    best = dens.groupBy(key).agg(F.max(F.struct(rounded_significant(F.col("__f")).alias("f"),
                                                (-F.col("__i")).alias("neg_i"))).alias("__b"))
    peaks = best.select(key, grid_value(-F.col("__b.neg_i")).alias(out))
    return stats.select(key, "n").join(peaks, key, "left")


def offset_histogram(pairs: DataFrame, group: str, value: str, width: float = 10.0,
                     lo: float = GRID_LO, hi: float = GRID_HI) -> DataFrame:
    """Counts and densities of ``value`` in bins of ``width`` over [lo, hi],
    the last bin closed; density is ``n / (group total × width)``."""
    bins = int(round((hi - lo) / width))
    b = F.least(F.floor((F.col(value) - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = pairs.groupBy(group, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    # The counts table is small (groups x bins), so a window total is cheap.
    totals = counts.withColumn("__total", F.sum("n").over(Window.partitionBy(group)))
    return (totals
            .select(group, "bin", (F.lit(lo) + F.lit(width) * (F.col("bin") - 1)).alias("bin_start"), "n",
                    (F.col("n") / (F.col("__total") * F.lit(width))).alias("density")))


def equal_width_counts(df: DataFrame, group: str, value: str, bins: int = 30) -> DataFrame:
    """Per group: count, mean, sample deviation, min, max and an array of
    ``bins`` counts over equal-width bins from min to max (last bin closed;
    all in the first bin when min equals max)."""
    stats = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("airings"), F.avg(value).alias("mean_lag"),
        F.stddev_samp(value).alias("std_lag"), F.min(value).alias("min_lag"), F.max(value).alias("max_lag"))
    width = F.col("max_lag") - F.col("min_lag")
    b = F.when(width > 0, F.least(F.floor((F.col(value) - F.col("min_lag")) / width * bins),
                                  F.lit(bins - 1))).otherwise(F.lit(0)).cast("int")
    per_bin = (df.join(stats.select(group, "min_lag", "max_lag"), group)
               .groupBy(group, b.alias("__b")).agg(F.count(F.lit(1)).alias("__n")))
    arrays = per_bin.groupBy(group).agg(F.map_from_entries(F.collect_list(F.struct("__b", "__n"))).alias("__m"))
    counts = F.transform(F.sequence(F.lit(0), F.lit(bins - 1)),
                         lambda i: F.coalesce(F.col("__m")[i], F.lit(0).cast("bigint")))
    return stats.join(arrays, group).select(group, "airings", "mean_lag", "std_lag", "min_lag", "max_lag",
                                            counts.alias("counts"))
