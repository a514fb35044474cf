"""Distribution study of bottle cost, retail price and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.operators import distribution, profile
from decanter.operators.profile import PRICE_MEASURES
from decanter.plans import inputs
from decanter.session import stored
from decanter.sources.sinks import report_sink

NORMAL_MEASURES = ("bottle_cost", "bottle_retail")


def price_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return distribution.percentiles(inputs.clean_sales(spark, base))


def approx_price_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return distribution.approx_percentiles(inputs.clean_sales(spark, base))


def price_density_histogram(spark: SparkSession, base: str) -> DataFrame:
    return distribution.density_histogram(inputs.clean_sales(spark, base))


def histogram_peaks(spark: SparkSession, base: str) -> DataFrame:
    return distribution.histogram_peaks(price_density_histogram(spark, base))


def fitted_normal_curve(spark: SparkSession, base: str) -> DataFrame:
    sales = inputs.clean_sales(spark, base)
    return distribution.normal_curve(distribution.measure_stats(sales, NORMAL_MEASURES))


def normality_test(spark: SparkSession, base: str) -> DataFrame:
    return distribution.normality_test(inputs.clean_sales(spark, base), NORMAL_MEASURES)


def distribution_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One row per measure: summary, quartiles, p99, histogram peak and normality test.

    Stored clean sales are aggregated three times: for the quartiles, for the moments
    and for the histogram, each reading only the measures' columns. With ``out_dir``, histogram bins, normal
    curves and pack frequencies (with the frequent-pack filter and modal pack)
    are written as named result tables.
    """
    sales = inputs.clean_sales(spark, base)
    quart = profile.describe_quartiles(sales, PRICE_MEASURES)
    stats = distribution.measure_stats(sales, PRICE_MEASURES)
    hist = distribution.density_histogram(sales, PRICE_MEASURES)
    peaks = distribution.histogram_peaks(hist)
    norm = distribution.normality_from_moments(
        stats.where(F.col("measure").isin(*NORMAL_MEASURES)))
    report = (quart.join(stats.select("measure", F.col("cap").alias("p99")), "measure")
              .join(peaks.select("measure", "peak_mid", "peak_density"), "measure", "left")
              .join(norm.select("measure", "k2", "p_value"), "measure", "left")
              .select("measure", F.col("n").cast("long").alias("n"), "mean", "stddev", "p25",
                      "p50", "p75", "p99", "peak_mid", "peak_density", "k2", "p_value"))
    if out_dir:
        freq = stored(profile.frequency_table(sales, "pack"), "pack-frequency")
        frequent = profile.frequent_values(freq, "pack")
        report_sink({
            "histogram_bins": hist,
            "normal_curves": distribution.normal_curve(
                stats.where(F.col("measure").isin(*NORMAL_MEASURES))),
            "pack_frequency": freq,
            "frequent_pack_sizes": frequent,
            "modal_pack_size": profile.modal_value(frequent, "pack"),
        }, out_dir, {"histogram_bins": ["measure", "bin"], "normal_curves": ["measure", "point"],
                     "pack_frequency": ["pack"], "frequent_pack_sizes": ["pack"]})
    return report
