"""County liquor activity and the 2022 vandalism regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.operators import activity, cleaning
from decanter.plans import inputs
from decanter.sources.sinks import report_sink
from decanter.sources.tables import read_table

SPAN = 3
N_TRAIN = 60


def county_activity(spark: SparkSession, base: str) -> DataFrame:
    return activity.county_activity(inputs.raw_lines(spark, base))


def county_activity_by_year(spark: SparkSession, base: str) -> DataFrame:
    return activity.county_activity_by_year(cleaning.typed_lines(inputs.raw_lines(spark, base)))


def county_activity_ewma(spark: SparkSession, base: str) -> DataFrame:
    yearly = county_activity_by_year(spark, base)
    smoothed = activity.ewma(yearly, ["county"], "year",
                             {"order_count": "ewma_orders", "total_gallons": "ewma_gallons"}, SPAN)
    return smoothed.select("county", "year", "ewma_orders", "ewma_gallons")


def latest_county_ewma(spark: SparkSession, base: str) -> DataFrame:
    return activity.latest_per_group(county_activity_ewma(spark, base), ["county"], "year",
                                     ["ewma_orders", "ewma_gallons"])


def _outcome(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "vandalism_counts")


def outcome_train_test_split(spark: SparkSession, base: str) -> DataFrame:
    split = activity.outcome_split(county_activity(spark, base), _outcome(spark, base), N_TRAIN)
    return split.select("county", "order_count", "total_gallons", "incidents", "split")


def vandalism_regression_report(spark: SparkSession, base: str,
                                out_dir: str | None = None) -> DataFrame:
    """Least-squares fits of vandalism on activity totals and on latest moving averages.

    With ``out_dir``, writes the per-county predictions of both models.
    """
    outcome = _outcome(spark, base)
    totals = activity.outcome_split(
        county_activity(spark, base).select("county", F.col("order_count").cast("double")
                                            .alias("f1"), F.col("total_gallons").alias("f2")),
        outcome, N_TRAIN).withColumn("model", F.lit("totals"))
    smoothed = activity.outcome_split(
        latest_county_ewma(spark, base).select("county", F.col("ewma_orders").alias("f1"),
                                               F.col("ewma_gallons").alias("f2")),
        outcome, N_TRAIN).withColumn("model", F.lit("ewma"))
    report, predictions = activity.regression_report(totals.unionByName(smoothed))
    if out_dir:
        report_sink({"vandalism_predictions": predictions.where(F.col("split") == "test").select(
            "model", "county", "split", "incidents", "prediction")}, out_dir,
            {"vandalism_predictions": ["model", "county"]})
    return report
