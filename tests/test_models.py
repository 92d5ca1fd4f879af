import datetime as dt

import os

from pyspark.sql import functions as F


def _source(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "green_trips.parquet"))


def _mae_vs_mean(rows, label, predicted, held):
    """Mean absolute error of the model and of predicting the training mean."""
    train = rows.where(~held).dropDuplicates(["trip_id"])
    mean = train.agg(F.avg(label)).first()[0]
    test = rows.where(held).dropDuplicates(["trip_id"]).join(predicted, "trip_id")
    out = test.agg(F.avg(F.abs(F.col(label) - F.col("pred"))), F.avg(F.abs(F.col(label) - F.lit(mean)))).first()
    return out[0], out[1]


def test_boosted_trees_equal_those_of_spark_ml(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    from hexcab.operators.boosting import fit_trees

    # Made-up rows: one feature with many values, one with a few, and one that is always the same.
    rows = spark.range(3000).selectExpr("id", "double(id * 7919 % 3001) AS a", "double(id * 31 % 7) AS b", "1D AS c").selectExpr(
        "*", "a * b / 100 + sin(a) + id * 13 % 17 / 5 AS y")
    vectors = VectorAssembler(inputCols=["a", "b", "c"], outputCol="v").transform(rows)
    ml = GBTRegressor(featuresCol="v", labelCol="y", maxIter=4, maxDepth=3, stepSize=0.1).fit(vectors).transform(vectors)
    expected = {r.id: r.prediction for r in ml.select("id", "prediction").collect()}
    ours = rows.select("id", fit_trees(rows, ["a", "b", "c"], "y", 4, 3)("a", "b", "c").alias("p")).collect()
    assert len(ours) == len(expected) and all(abs(r.p - expected[r.id]) < 1e-9 for r in ours)


def test_training_rows_take_a_byte_for_each_feature():
    import numpy as np
    import pyarrow as pa

    from hexcab.operators.boosting import _packed

    values = np.arange(1000.0)
    batch = pa.RecordBatch.from_arrays([pa.array(values)] * 4, ["a", "b", "c", "label"])
    packed, = _packed([np.array([99.5, 499.5])] * 3)([batch])
    ranges, rest = (packed.column(c)[0].as_py() for c in ("ranges", "rest"))
    assert ranges == (bytes(100) + b"\1" * 400 + b"\2" * 500) * 3 and rest == values.tobytes()
