"""Forecast evaluation: a model's win probabilities and spreads against a
rating-only baseline, on held-out games, per subgroup.

Both forecasters are fitted on the training games only: win probabilities by
MLlib logistic regression, spreads by least squares from one moment
aggregate. The held-out rows are scored JVM-side and every summary (Brier
score, calibration bins, spread error by margin bucket) is one grouped
aggregation over (subgroup, bucket) keys, so no step gathers games on the
driver or in one task. Calibration bins are fixed probability tenths rather
than ranked deciles, which would need a global sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelstat.operators import regression
from duelstat.operators.screening import tag_strata
from duelstat.session import stage_table

# Absolute final margin buckets for the spread error (name, low, high).
MARGIN_BUCKETS = (("0-7", 0, 7), ("8-14", 8, 14), ("15-21", 15, 21), ("22+", 22, None))


def _win_probability(train: DataFrame, test: DataFrame, xs: Sequence[str], out: str) -> DataFrame:
    va = VectorAssembler(inputCols=list(xs), outputCol="_x")
    model = LogisticRegression(featuresCol="_x", labelCol="_y", regParam=0.0, maxIter=100).fit(
        va.transform(train).select("_x", "_y"))
    scored = model.transform(va.transform(test))
    return scored.withColumn(out, vector_to_array("probability")[1]).drop("_x", "rawPrediction", "probability",
                                                                          "prediction")


def _spread(train: DataFrame, test: DataFrame, xs: Sequence[str], out: str) -> DataFrame:
    coefs = regression.ols(train.withColumn("_all", F.lit(1)), "spread", list(xs), ["_all"])
    scored = regression.residualize(test.withColumn("_all", F.lit(1)), coefs, "spread", list(xs), ["_all"])
    return scored.withColumnRenamed("predicted", out).drop("_all", "residual", "abs_residual", "sq_residual")


def evaluate(games: DataFrame, model_xs: Sequence[str], baseline_xs: Sequence[str],
             subgroups: Mapping[str, Column], tolerance: float = 0.05, min_bin: int = 20,
             buckets=MARGIN_BUCKETS) -> DataFrame:
    """``games`` carry split ('train'/'test'), spread (home minus away) and
    the predictor columns. Ties and rows missing a predictor are left out so
    both forecasters are judged on the same games.

    Returns (section, subgroup_type, subgroup, bucket, n, model, baseline,
    observed, passed): Brier scores (passed when the model beats the
    baseline), calibration per probability tenth (passed when within
    ``tolerance`` or fewer than ``min_bin`` games) and mean absolute spread
    error per margin bucket (passed when the model beats the baseline).
    """
    xs = list(dict.fromkeys([*model_xs, *baseline_xs]))
    rows = games.where(F.col("spread").isNotNull() & (F.col("spread") != 0)).dropna(subset=xs) \
        .withColumn("_y", (F.col("spread") > 0).cast("double"))
    # The fits pass over the rows many times: read them from a written table.
    rows = stage_table(rows, "forecast-rows")
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    test = _win_probability(train, test, model_xs, "p_model")
    test = _win_probability(train, test, baseline_xs, "p_base")
    test = _spread(train, test, model_xs, "spread_model")
    test = _spread(train, test, baseline_xs, "spread_base")
    tagged = tag_strata(test, subgroups)
    keys = ["subgroup_type", "subgroup"]
    tagged = tagged.withColumnRenamed("stratum_type", "subgroup_type").withColumnRenamed("stratum", "subgroup")

    brier = tagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("p_model") - F.col("_y"), 2)).alias("model"),
        F.avg(F.pow(F.col("p_base") - F.col("_y"), 2)).alias("baseline"),
        F.avg("_y").alias("observed"))
    brier = brier.select(F.lit("brier").alias("section"), *keys, F.lit(None).cast("string").alias("bucket"),
                         "n", "model", "baseline", "observed", (F.col("model") <= F.col("baseline")).alias("passed"))

    tenth = F.least(F.floor(F.col("p_model") * 10), F.lit(9)).cast("int")
    label = F.format_string("%.1f-%.1f", tenth / 10.0, (tenth + 1) / 10.0)
    cal = tagged.groupBy(*keys, label.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("p_model").alias("model"), F.avg("p_base").alias("baseline"),
        F.avg("_y").alias("observed"))
    cal = cal.select(F.lit("calibration").alias("section"), *keys, "bucket", "n", "model", "baseline", "observed",
                     ((F.col("n") < min_bin) | (F.abs(F.col("model") - F.col("observed")) <= tolerance))
                     .alias("passed"))

    margin = F.abs(F.col("spread"))
    bucket = None
    for name, lo, hi in buckets:
        cond = margin >= lo if hi is None else margin.between(lo, hi)
        bucket = F.when(cond, name) if bucket is None else bucket.when(cond, name)
    err = tagged.groupBy(*keys, bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("spread_model") - F.col("spread"))).alias("model"),
        F.avg(F.abs(F.col("spread_base") - F.col("spread"))).alias("baseline"),
        F.avg(margin).alias("observed"))
    err = err.select(F.lit("spread_error").alias("section"), *keys, "bucket", "n", "model", "baseline", "observed",
                     (F.col("model") <= F.col("baseline")).alias("passed"))
    return brier.unionByName(cal).unionByName(err)
