from fractions import Fraction

from pyspark.ml.evaluation import BinaryClassificationEvaluator


from ctrlab.operators import metrics as mt

PAIRS = [(2.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0), (-1.0, 1.0), (-2.0, 0.0)]


def _pairs(spark, rows=PAIRS, parts=3):
    return spark.createDataFrame(rows, "score double, label double").repartition(parts)


def test_threshold_curve_worked_example(spark):
    curve = mt.threshold_counts(_pairs(spark), with_totals=True)
    got = {r["threshold"]: (r["tp"], r["fp"]) for r in curve.collect()}
    assert got == {2.0: (1, 0), 1.0: (2, 1), 0.0: (2, 2), -1.0: (3, 2), -2.0: (3, 3)}
    prec = {r["threshold"]: r["precision"] for r in mt.precision_by_threshold(curve).collect()}
    rec = {r["threshold"]: r["recall"] for r in mt.recall_by_threshold(curve).collect()}
    f1 = {r["threshold"]: r["f1"] for r in mt.f1_by_threshold(curve).collect()}
    assert Fraction(prec[1.0]).limit_denominator(100) == Fraction(2, 3)
    assert Fraction(rec[2.0]).limit_denominator(100) == Fraction(1, 3)
    assert [Fraction(f1[t]).limit_denominator(100) for t in (2.0, 1.0, 0.0, -1.0, -2.0)] == [
        Fraction(1, 2), Fraction(2, 3), Fraction(4, 7), Fraction(3, 4), Fraction(2, 3)]


def test_auc_matches_worked_example_and_spark(spark):
    row = mt.area_under_roc(_pairs(spark)).first()
    assert abs(row["auc"] - 13 / 18) < 1e-12 and row["positives"] == 3 and row["negatives"] == 3
    rows = [(float((i * 37) % 101) / 7.0, float((i * 13) % 5 == 0 or i % 7 == 0)) for i in range(3000)]
    df = _pairs(spark, rows, 5)
    ours = mt.area_under_roc(df).first()["auc"]
    theirs = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(df)
    assert abs(ours - theirs) < 1e-9


def test_auc_null_without_both_classes(spark):
    row = mt.area_under_roc(_pairs(spark, [(1.0, 1.0), (2.0, 1.0)])).first()
    assert row["auc"] is None and row["negatives"] == 0


def test_curve_is_monotone_and_layout_independent(spark):
    rows = [(float(i % 97), float(i % 3 == 0)) for i in range(5000)]
    a = sorted(mt.threshold_counts(_pairs(spark, rows, 1)).collect())
    b = sorted(mt.threshold_counts(_pairs(spark, rows, 9)).collect())
    assert a == b
    desc = sorted(a, key=lambda r: -r["threshold"])
    assert all(x["tp"] <= y["tp"] and x["fp"] <= y["fp"] for x, y in zip(desc, desc[1:]))
    assert desc[-1]["tp"] == sum(1 for _, lbl in rows if lbl == 1.0)


def test_binned_curve(spark):
    rows = [(float(i), float(i % 4 == 0)) for i in range(45)]
    binned = sorted(mt.threshold_counts_binned(_pairs(spark, rows), bins=10).collect(), key=lambda r: -r["threshold"])
    # 45 distinct scores, runs of 4: 12 runs, each reporting its lowest score.
    assert len(binned) == 12 and binned[0]["threshold"] == 41.0 and binned[-1]["threshold"] == 0.0
    few = mt.threshold_counts_binned(_pairs(spark), bins=10).count()
    assert few == 5
