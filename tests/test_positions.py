"""Positions in a global order, on enough rows to be sorted over several partitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from duelstat.operators.prepare import dense_index, exact_quantiles


def test_quantiles_and_ids_of_many_rows(spark):
    rows = spark.range(1_200_000).select((F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / (1 << 40)).alias("x"), "id")
    values = rows.toPandas()["x"].to_numpy()
    assert exact_quantiles(rows, "x", [0.25, 0.5, 0.75]) == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]))
    ids = dense_index(rows.select(F.format_string("n%08d", "id").alias("name")), ["name"], "i")
    found = ids.agg(F.count_distinct("i"), F.min("i"), F.max("i"), F.sum((F.substring("name", 2, 8).cast("int") != F.col("i")).cast("int"))).first()
    assert tuple(found) == (1_200_000, 0, 1_199_999, 0)
