"""Models: random-forest importances and forecasts (MLlib), seeded holdout splits,
two-feature least squares and regression metrics.

Training data are aggregates or per-year slices that stay distributed; only
model parameters and scores come back to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decanter.operators.selection import kth_smallest
from decanter.session import stored

FOREST_TREES = 100
FOREST_SEED = 42
#: Equal training rows beyond this number are drawn together, as that many rows of greater weight.
MAX_EQUAL_ROWS = 16
WEIGHT = "_weight"


def forest(label: str, num_trees: int = FOREST_TREES, seed: int = FOREST_SEED,
           max_depth: int = 10, max_bins: int = 64) -> RandomForestRegressor:
    """Random forest regressor that considers every feature at each split."""
    return RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=num_trees,
                                 seed=seed, maxDepth=max_depth, maxBins=max_bins,
                                 featureSubsetStrategy="all")


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack columns into one vector column, skipping rows with an invalid value."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="skip").transform(df)


def weigh_equal_rows(df: DataFrame, most: int = MAX_EQUAL_ROWS) -> DataFrame:
    """Up to ``most`` of each set of equal rows, with a weight ``_weight`` that makes up for the others.

    Every row counts in full. The number of rows follows the different values, which grow far
    slower than sales, and trees still draw equal rows apart from each other.
    """
    copies = F.least("_n", F.lit(most))
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
            .select(*df.columns, (F.col("_n") / copies).alias(WEIGHT),
                    F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias("_copy")).drop("_copy"))


def forest_importances(df: DataFrame, features: Sequence[str], label: str,
                       num_trees: int = FOREST_TREES, seed: int = FOREST_SEED) -> list[float]:
    """Impurity-based importances of a fitted forest, normalised to sum to 1."""
    rows = weigh_equal_rows(df.select(*features, F.col(label).cast("double").alias(label)))
    # So few rows would end up in one partition, though each is put through every tree.
    rows = rows.repartition(df.sparkSession.sparkContext.defaultParallelism)
    model = forest(label, num_trees, seed).setWeightCol(WEIGHT).fit(assemble_features(rows, features))
    imp = [float(v) for v in model.featureImportances.toArray()]
    total = sum(imp)
    return [v / total for v in imp] if total > 0 else imp


def importances_by_group(spark: SparkSession, df: DataFrame, group: str, groups: Sequence,
                         features: Sequence[str], label: str, num_trees: int = FOREST_TREES,
                         seed: int = FOREST_SEED) -> DataFrame:
    """One forest per group value (for example per year): (group, feature, importance).

    The forests are independent, so they are fitted as concurrent Spark jobs
    from a few driver threads; each fit is itself distributed.
    """
    def fit(g):
        part = df.where(F.col(group) == F.lit(g))
        if part.limit(1).count() == 0:
            return []
        imp = forest_importances(part, features, label, num_trees, seed)
        return [(g, f, v) for f, v in zip(features, imp)]
    with ThreadPoolExecutor(max_workers=max(1, min(len(groups), 4))) as pool:
        rows = [r for part in pool.map(fit, list(groups)) for r in part]
    schema = T.StructType([T.StructField(group, T.IntegerType()),
                           T.StructField("feature", T.StringType()),
                           T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def holdout_split(df: DataFrame, keys: Sequence[str], test_fraction: float = 0.2,
                  seed: int = FOREST_SEED) -> DataFrame:
    """Adds ``split``: exactly ceil(test_fraction * n) rows 'test', the rest 'train'.

    The rows with the smallest seeded hashes of their keys are the test rows, so the split depends
    only on the keys and the seed. The last of these hashes is searched for, not sorted for, so
    tables may have any size; only rows that share it are put in order.
    """
    rows = stored(df.withColumn("_place", F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])), "holdout")
    n_test = math.ceil(rows.count() * test_fraction - 1e-9)
    if not n_test:
        return rows.drop("_place").withColumn("split", F.lit("train"))
    place = F.col("_place")
    last = F.lit(kth_smallest(rows, {"_place": [n_test - 1]})["_place", n_test - 1])
    before, equal = rows.agg(F.count_if(place < last), F.count_if(place == last)).first()
    split = F.when(place <= last, "test").otherwise("train")
    if before + equal == n_test:
        return rows.withColumn("split", split).drop("_place")
    order = F.row_number().over(Window.partitionBy("_place").orderBy(*keys))
    shared = rows.where(place == last).withColumn("split", F.when(order <= n_test - before, "test").otherwise("train"))
    return rows.where(place != last).withColumn("split", split).unionByName(shared).drop("_place")


def regression_metrics(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: n, mse and r2 = 1 - mse / population variance of the label."""
    err = F.col(label) - F.col(prediction)
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
                 F.var_pop(F.col(label)).alias("_var"))
    return agg.select("n", "mse", (1 - F.try_divide(F.col("mse"), F.col("_var"))).alias("r2"))


def forecast_with_holdout(spark: SparkSession, series: DataFrame, features: Sequence[str],
                          label: str, future: dict, num_trees: int = FOREST_TREES,
                          seed: int = FOREST_SEED) -> DataFrame:
    """Fit on the 'train' rows, score on 'test', refit on all rows, predict ``future``.

    ``series`` carries the features, the label and ``split``. Returns one row:
    n_months, n_test, mse, r2 and the forecast.
    """
    data = assemble_features(series.select(*features, F.col(label).cast("double").alias(label),
                                           "split"), features)
    data = data.persist()
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    # The holdout model and the refit on all rows are independent fits.
    with ThreadPoolExecutor(max_workers=2) as pool:
        holdout_fit = pool.submit(forest(label, num_trees, seed).fit, train)
        full_fit = pool.submit(forest(label, num_trees, seed).fit, data)
        model, full = holdout_fit.result(), full_fit.result()
    scored = regression_metrics(model.transform(test), label).collect()[0]
    counts = data.agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col("split") == "test").alias("t")).collect()[0]
    fut = spark.createDataFrame([tuple(float(future[f]) for f in features)],
                                T.StructType([T.StructField(f, T.DoubleType()) for f in features]))
    pred = full.transform(assemble_features(fut, features)).collect()[0]["prediction"]
    data.unpersist()
    schema = "n_months int, n_test int, mse double, r2 double, forecast double"
    return spark.createDataFrame([(int(counts["n"]), int(counts["t"]), scored["mse"],
                                   scored["r2"], float(pred))], schema)


def linear_fit(df: DataFrame, features: Sequence[str], label: str) -> tuple[list[float], float]:
    """Ordinary least squares with intercept on any number of features (MLlib normal equations).

    Returns (weights, intercept); only these parameters come back to the driver.
    """
    from pyspark.ml.regression import LinearRegression
    data = assemble_features(df.select(*features, F.col(label).cast("double").alias(label)),
                             features)
    model = LinearRegression(featuresCol="features", labelCol=label, solver="normal",
                             regParam=0.0, fitIntercept=True, standardization=False).fit(data)
    return [float(w) for w in model.coefficients.toArray()], float(model.intercept)


def least_squares_2(df: DataFrame, f1: str, f2: str, label: str,
                    by: Sequence[str] = ()) -> DataFrame:
    """Ordinary least squares with intercept on two features, per group, in closed form.

    From one aggregation of means and population (co)variances:
    [s11 s12; s12 s22] w = [s1y; s2y], b = mean(y) - w1 mean(f1) - w2 mean(f2).
    Output: *by, n, w1, w2, b (NULL weights when the features are collinear).
    """
    x1, x2, y = F.col(f1).cast("double"), F.col(f2).cast("double"), F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
            F.avg(y).alias("my"), F.var_pop(x1).alias("s11"), F.var_pop(x2).alias("s22"),
            F.covar_pop(x1, x2).alias("s12"), F.covar_pop(x1, y).alias("s1y"),
            F.covar_pop(x2, y).alias("s2y")]
    stats = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    w1 = F.try_divide(F.col("s1y") * F.col("s22") - F.col("s2y") * F.col("s12"), det)
    w2 = F.try_divide(F.col("s2y") * F.col("s11") - F.col("s1y") * F.col("s12"), det)
    fitted = stats.withColumns({"w1": w1, "w2": w2})
    b = F.col("my") - F.col("w1") * F.col("m1") - F.col("w2") * F.col("m2")
    return fitted.select(*by, "n", "w1", "w2", b.alias("b"))
