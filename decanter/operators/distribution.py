"""Distribution statistics: percentiles, density histograms, normal fit and normality test.

Exact percentiles are found by narrowing the range of values they can lie in (see
`decanter.operators.selection`), a few passes in bounded memory. ``approx_percentiles``
takes one pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decanter.functions.numeric import equal_width_bin
from decanter.operators.joins import join_fixed
from decanter.operators.profile import PRICE_MEASURES
from decanter.operators.regional import metric_histogram
from decanter.operators.selection import exact_percentiles

PROBS = (0.25, 0.5, 0.75, 0.99)


def long_values(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """(measure, value) rows for the non-NULL values of each measure."""
    items = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
             for m in measures]
    return (df.select(F.explode(F.array(*items)).alias("_v"))
            .select("_v.measure", "_v.value").where(F.col("value").isNotNull()))


def value_counts(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """How often each non-NULL value of each measure occurs: (measure, value, n)."""
    return long_values(df, measures).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))


def _nulls(probs: Sequence[float]):
    """What stands for the percentiles of no values."""
    return F.array(*[F.lit(None).cast("double")] * len(probs))


def percentiles(df: DataFrame, measures: Sequence[str] = PRICE_MEASURES,
                probs: Sequence[float] = PROBS) -> DataFrame:
    """Exact, linearly interpolated percentiles: (measure, prob, value)."""
    found = exact_percentiles(df, measures, probs)
    rows = [(m, float(p), value) for m in measures for p, value in zip(probs, found[m])]
    return df.sparkSession.createDataFrame(rows, "measure string, prob double, value double")


def approx_percentiles(df: DataFrame, measures: Sequence[str] = PRICE_MEASURES,
                       probs: Sequence[float] = PROBS, accuracy: int = 10000) -> DataFrame:
    """Percentiles from Spark's bounded-memory quantile sketch (rank error about 1/accuracy)."""
    arr = F.array(*[F.lit(float(p)) for p in probs])
    row = df.agg(*[F.percentile_approx(F.col(m).cast("double"), arr, accuracy).alias(m)
                   for m in measures])
    items = [F.struct(F.lit(m).alias("measure"), F.col(m).alias("q")) for m in measures]
    per = row.select(F.explode(F.array(*items)).alias("_m"))
    return per.select(F.col("_m.measure").alias("measure"),
                      F.explode(F.arrays_zip(arr.alias("prob"), F.coalesce(F.col("_m.q"), _nulls(probs)).alias("value")))
                      .alias("_z")) \
        .select("measure", F.col("_z.prob").alias("prob"), F.col("_z.value").alias("value"))


def measure_stats(df: DataFrame, measures: Sequence[str], cap_prob: float | None = 0.99) -> DataFrame:
    """Per measure: n, mean, sample stddev, population variance, skewness, kurtosis and cap,
    which is the measure's percentile at ``cap_prob`` (NULL without one)."""
    caps = exact_percentiles(df, measures, [cap_prob]) if cap_prob is not None else {m: [None] for m in measures}
    aggs = []
    for m in measures:
        c = F.col(m).cast("double")
        aggs += [F.count(c).alias(f"{m}__n"), F.avg(c).alias(f"{m}__mean"),
                 F.stddev_samp(c).alias(f"{m}__stddev"), F.var_pop(c).alias(f"{m}__var_pop"),
                 F.skewness(c).alias(f"{m}__skew"), F.kurtosis(c).alias(f"{m}__kurt"),
                 F.first(F.lit(caps[m][0]).cast("double")).alias(f"{m}__cap")]
    row = df.agg(*aggs)
    fields = ["n", "mean", "stddev", "var_pop", "skew", "kurt", "cap"]
    items = [F.struct(F.lit(m).alias("measure"), *[F.col(f"{m}__{f}").alias(f) for f in fields])
             for m in measures]
    return (row.select(F.explode(F.array(*items)).alias("_m"))
            .select("_m.measure", *[F.col(f"_m.{f}").alias(f) for f in fields]))


def density_histogram(df: DataFrame, measures: Sequence[str] = PRICE_MEASURES, bins: int = 49,
                      cap_prob: float = 0.99, caps: DataFrame | None = None) -> DataFrame:
    """Equal-width density histogram of each measure on [0, cap], cap = its percentile.

    Bins are [i w, (i+1) w) with the last also holding cap; values outside [0, cap]
    are left out of the total as well. Output: measure, bin, lower, upper, n, density.
    A table of (measure, cap) may give the caps.
    """
    distinct = value_counts(df, measures)
    if caps is None:
        caps = percentiles(df, measures, [cap_prob]).withColumnRenamed("value", "cap")
    caps = caps.where(F.col("cap") > 0)
    values = join_fixed(distinct, caps, "measure")
    binned = values.select("measure", "n", equal_width_bin("value", 0.0, F.col("cap"), bins).alias("bin"))
    counts = binned.where(F.col("bin").isNotNull()).groupBy("measure", "bin").agg(F.sum("n").alias("n"))
    grid = caps.select("measure", "cap", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = grid.join(counts, ["measure", "bin"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    width = F.col("cap") / F.lit(float(bins))
    in_range = F.sum("n").over(Window.partitionBy("measure"))
    return full.select(
        "measure", F.col("bin").cast("int").alias("bin"),
        (F.col("bin") * width).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("cap")).otherwise((F.col("bin") + 1) * width)
        .alias("upper"),
        F.col("n").cast("long").alias("n"),
        F.try_divide(F.col("n").cast("double"), in_range * width).alias("density"))


def histogram_peaks(hist: DataFrame) -> DataFrame:
    """Tallest bin per measure (lowest bin among equal counts): bin, midpoint, density."""
    best = hist.groupBy("measure").agg(
        F.min_by(F.struct("bin", "lower", "upper", "density"),
                 F.struct((-F.col("n")).alias("neg_n"), F.col("bin"))).alias("p"))
    return best.select("measure", F.col("p.bin").alias("peak_bin"),
                       ((F.col("p.lower") + F.col("p.upper")) / 2).alias("peak_mid"),
                       F.col("p.density").alias("peak_density"))


def normal_curve(stats: DataFrame, points: int = 100) -> DataFrame:
    """Normal density with each measure's mean and sample stddev at ``points`` points on [0, cap].

    ``stats`` has measure, n, mean, stddev, cap (see `measure_stats`).
    """
    ok = stats.where((F.col("n") >= 2) & (F.col("stddev") > 0))
    pts = ok.select("measure", "mean", "stddev", "cap",
                    F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("cap") * F.col("point") / F.lit(float(points - 1))
    s = F.col("stddev")
    dens = F.exp(-F.pow(x - F.col("mean"), 2) / (2 * s * s)) / (s * F.lit(math.sqrt(2 * math.pi)))
    return pts.select("measure", F.col("point").cast("int").alias("point"), x.alias("x"),
                      dens.alias("density"))


def normality_from_moments(stats: DataFrame) -> DataFrame:
    """D'Agostino-Pearson K^2 test from n, population skewness and excess kurtosis.

    Z1 is D'Agostino's skewness statistic, Z2 the Anscombe-Glynn kurtosis
    statistic; p is the chi-square (2 degrees of freedom) survival exp(-K2/2).
    NULL when n < 8 or the variance is 0.
    """
    n = F.col("n").cast("double")
    ok = (F.col("n") >= 8) & (F.col("var_pop") > 0)
    g = F.col("skew")
    b2 = F.col("kurt") + 3
    y = g * F.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt(2 * (beta2 - 1)) - 1
    z1 = F.asinh(y / F.sqrt(2 / (w2 - 1))) / F.sqrt(F.log(w2) / 2)
    e = 3 * (n - 1) / (n + 1)
    var_b2 = 24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    u = (b2 - e) / F.sqrt(var_b2)
    sb1 = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(
        6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + (8 / sb1) * (2 / sb1 + F.sqrt(1 + 4 / (sb1 * sb1)))
    z2 = (1 - 2 / (9 * a) - F.cbrt((1 - 2 / a) / (1 + u * F.sqrt(2 / (a - 4))))) / F.sqrt(2 / (9 * a))
    k2 = z1 * z1 + z2 * z2
    return stats.select("measure", F.col("n").cast("long").alias("n"),
                        F.when(ok, z1).alias("skew_z"), F.when(ok, z2).alias("kurt_z"),
                        F.when(ok, k2).alias("k2"), F.when(ok, F.exp(-k2 / 2)).alias("p_value"))


def normality_test(df: DataFrame, measures: Sequence[str] = ("bottle_cost", "bottle_retail")
                   ) -> DataFrame:
    return normality_from_moments(measure_stats(df, measures, cap_prob=None))


def count_histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width counts of one column's non-NULL values on [min, max].

    Bins are [lo + i w, lo + (i+1) w) with the maximum in the last bin; when all
    values are equal there is a single bin. Output: bin, lower, upper, n.
    """
    wide = df.select(F.lit("all").alias("county"), F.col(column).cast("double").alias(column))
    return metric_histogram(wide, bins, [column]).drop("metric")
