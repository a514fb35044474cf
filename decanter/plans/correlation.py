"""Correlation study: yearly correlation matrices and random-forest feature importances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from decanter.operators import correlation, models
from decanter.operators.correlation import CORRELATION_YEARS
from decanter.plans import inputs
from decanter.sources.sinks import report_sink


def correlation_by_year(spark: SparkSession, base: str,
                        years: Sequence[int] = CORRELATION_YEARS) -> DataFrame:
    return correlation.correlation_by_year(inputs.clean_sales(spark, base), years=years)


def standardized_features(spark: SparkSession, base: str,
                          years: Sequence[int] = CORRELATION_YEARS) -> DataFrame:
    return correlation.standardized_features(inputs.clean_sales(spark, base), years=years)


def feature_importance_by_year(spark: SparkSession, base: str,
                               years: Sequence[int] = CORRELATION_YEARS) -> DataFrame:
    """Forest importances of the standardised features for dollar sales, per year.

    The standardised slice is persisted because each forest reads it many times.
    """
    z = standardized_features(spark, base, years).persist()
    features = [f"z_{c}" for c in correlation.IMPORTANCE_FEATURES]
    imp = models.importances_by_group(spark, z, "year", years, features,
                                      correlation.IMPORTANCE_LABEL)
    rows = imp.collect()
    z.unpersist()
    names = dict(zip(features, correlation.IMPORTANCE_FEATURES))
    return spark.createDataFrame([(r["year"], names[r["feature"]], r["importance"]) for r in rows],
                                 "year int, feature string, importance double")


def correlation_report(spark: SparkSession, base: str, out_dir: str | None = None,
                       years: Sequence[int] = CORRELATION_YEARS) -> DataFrame:
    """Yearly correlation matrices; with ``out_dir`` the matrices and the yearly
    importances are written as named result tables."""
    matrices = correlation_by_year(spark, base, years)
    if out_dir:
        report_sink({"correlation_matrices": matrices,
                     "feature_importances": feature_importance_by_year(spark, base, years)}, out_dir,
                    {"correlation_matrices": ["year", "col_a", "col_b"],
                     "feature_importances": ["year", "feature"]})
    return matrices
