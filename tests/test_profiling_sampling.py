from pyspark.sql import functions as F

from ctrlab.operators import dedupe as dd
from ctrlab.operators import profiling as pf
from ctrlab.operators import sampling as sp
from ctrlab.plans import reports, sampling
from tests.helpers import request_row, requests_df


def test_missing_percent_counts_marker_and_null(spark):
    df = spark.createDataFrame([(8, "bat", None), (64, "mouse", "no-value"), (-27, "horse", None),
                                (12, "no-value", None)], "number int, word string, nullCol string")
    got = {r["column_name"]: r["missing_percent"] for r in pf.missing_percent(df).collect()}
    assert got == {"number": 0.0, "word": 25.0, "nullCol": 100.0}
    third = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    assert pf.missing_percent(third).first()["missing_percent"] == 33.0
    empty = spark.createDataFrame([], "x int")
    assert pf.missing_percent(empty).first()["missing_percent"] is None
    assert pf.drop_sparse_columns(empty).columns == ["x"]


def test_drop_sparse_columns(spark):
    words = spark.createDataFrame([(8, "bat"), (64, "mouse"), (-27, "horse")], "number int, word string")
    assert pf.drop_sparse_columns(words).columns == ["number", "word"]
    with_null = words.withColumn("nullCol", F.lit(None))
    assert pf.drop_sparse_columns(with_null).columns == ["number", "word"]
    # 259 missing in 1,000 is 25.9%, floored to 25, which is not above 25.
    rows = [(i, None if i < 259 else "x") for i in range(1000)]
    df = spark.createDataFrame(rows, "i int, s string")
    assert pf.drop_sparse_columns(df, 25).columns == ["i", "s"]
    assert pf.drop_sparse_columns(df, 24).columns == ["i"]


def test_keyed_split_is_partition_independent(spark, small_dir):
    a = sampling.random_split(spark, small_dir)
    b = sampling.random_split(spark, small_dir).repartition(7, "request_id")
    assert sorted(a.collect()) == sorted(b.collect())
    sides = {r["request_id"]: set() for r in a.collect()}
    for r in a.collect():
        sides[r["request_id"]].add(r["split"])
    assert all(len(s) == 1 for s in sides.values())
    train, test = sp.random_split(spark.range(20000).withColumnRenamed("id", "request_id"), (0.8, 0.2))
    n_train, n_test = train.count(), test.count()
    assert n_train + n_test == 20000 and 0.78 < n_train / 20000 < 0.82
    assert train.join(test, "request_id").count() == 0


def test_stratified_split_balanced_labels(spark):
    labels = [1, 1, 0, 1, 0, 0, 1, 1, 0, 0] * 2
    df = spark.createDataFrame([(i, v) for i, v in enumerate(labels)], "request_id int, label int")
    out = sp.stratified_split(df, (0.7, 0.3), seed=12345)
    assert out.count() == 20
    train = out.filter("split = 'train'").count()
    assert train >= 20 - train
    big = spark.range(50000).select(F.col("id").alias("request_id"),
                                    F.when(F.col("id") % 8 == 0, "true").otherwise("false").alias("label"))
    shares = {r["label"]: r["share"] for r in sp.stratified_split(big).groupBy("label").agg(
        F.avg(F.when(F.col("split") == "train", 1.0).otherwise(0.0)).alias("share")).collect()}
    assert all(abs(s - 0.7) < 0.02 for s in shares.values())


def test_limit_rows_takes_first_by_key(spark):
    df = requests_df(spark, [request_row(i) for i in range(30, 0, -1)])
    got = [r["request_id"] for r in sp.limit_rows(df, 5).collect()]
    assert got == [1, 2, 3, 4, 5]


def test_dedupe_keeps_earliest_and_is_idempotent(spark, odd_dir):
    out = reports.dedupe_requests(spark, odd_dir)
    assert out.count() == out.select("request_id").distinct().count()
    again = dd.dedupe_requests(out)
    assert sorted(map(str, again.collect())) == sorted(map(str, out.collect()))
    raw = spark.read.parquet(f"{odd_dir}/bid_requests.parquet")
    earliest = raw.groupBy("request_id").agg(F.min("received_at").alias("m"))
    assert out.join(earliest, "request_id").filter(F.col("m") != F.col("received_at")).count() == 0
