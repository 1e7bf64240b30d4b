"""Binary-classification curves and ROC area over (score, label) pairs.

Pairs are first grouped by score (one row per distinct score with its positive and negative
counts, combined map-side), so tied scores always share one threshold.  Cumulative counts
by descending score come from :func:`ctrlab.operators.ranking.running_totals`, which keeps
the global order distributed instead of funnelling it through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrlab.operators.ranking import running_totals


def score_counts(pairs: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """(threshold, pos, neg): pairs per distinct score, by label 1.0 / 0.0."""
    return pairs.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1.0).alias("pos"), F.count_if(F.col(label) == 0.0).alias("neg"))


def threshold_counts(pairs: DataFrame, score: str = "score", label: str = "label",
                     with_totals: bool = False, with_rank: bool = False) -> DataFrame:
    """(threshold, tp, fp, pos, neg): pairs with score >= threshold by label, per distinct score.

    ``with_totals`` adds ``P`` and ``N``; ``with_rank`` adds the 1-based position of the
    threshold in descending order.
    """
    counts = score_counts(pairs, score, label)
    sums = {"tp": "pos", "fp": "neg"}
    if with_rank:
        counts = counts.withColumn("_one", F.lit(1))
        sums["rank"] = "_one"
    cum = running_totals(counts, [F.col("threshold").desc()], sums, with_totals=with_totals)
    cols = ["threshold", F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
            "pos", "neg"]
    if with_totals:
        cols += [F.col("tp_total").cast("bigint").alias("P"), F.col("fp_total").cast("bigint").alias("N")]
    if with_rank:
        cols += [F.col("rank").cast("bigint").alias("rank")]
    return cum.select(*cols)


def threshold_counts_binned(pairs: DataFrame, bins: int = 10, score: str = "score",
                            label: str = "label") -> DataFrame:
    """The threshold curve coarsened to runs of ``floor(d / bins)`` consecutive distinct scores.

    Each run reports its lowest score with the counts at that threshold.  With fewer than
    two scores per run (or ``bins`` = 0) every distinct score is kept.  Binning is global.
    """
    return coarse_curve(threshold_counts(pairs, score, label, with_rank=True), bins).select("threshold", "tp", "fp")


def coarse_curve(curve: DataFrame, bins: int = 10) -> DataFrame:
    """A threshold curve with ``rank`` in runs of ``floor(d / bins)`` of its d thresholds."""
    run = curve.count() // bins if bins > 0 else 0
    if run < 2:
        return curve.drop("rank")
    others = [F.max(name).alias(name) for name in curve.columns if name not in ("threshold", "rank", "pos", "neg")]
    return (curve.groupBy(F.floor((F.col("rank") - 1) / F.lit(run)).alias("_run"))
            .agg(F.min("threshold").alias("threshold"), *others).drop("_run"))


def precision_by_threshold(curve: DataFrame) -> DataFrame:
    return curve.select("threshold", (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"))


def recall_by_threshold(curve: DataFrame) -> DataFrame:
    """Recall tp / P (0.0 when there are no positives); ``curve`` needs the ``P`` column."""
    return curve.select("threshold", F.coalesce(F.try_divide(F.col("tp"), F.col("P")), F.lit(0.0))
                        .cast("double").alias("recall"))


def f1_by_threshold(curve: DataFrame) -> DataFrame:
    """F-measure 2 tp / (tp + fp + P) (0.0 when the denominator is 0); needs ``P``."""
    denom = F.col("tp") + F.col("fp") + F.col("P")
    return curve.select("threshold", F.coalesce(F.try_divide(2 * F.col("tp"), denom), F.lit(0.0))
                        .cast("double").alias("f1"))


def with_rates(curve: DataFrame) -> DataFrame:
    """``curve`` (with ``P``) with precision, recall and f1 beside the counts."""
    tp, fp, positives = F.col("tp"), F.col("fp"), F.col("P")
    return curve.select("*", (tp / (tp + fp)).alias("precision"),
                        F.coalesce(F.try_divide(tp, positives), F.lit(0.0)).alias("recall"),
                        F.coalesce(F.try_divide(2 * tp, tp + fp + positives), F.lit(0.0)).alias("f1"))


def area_under_roc(pairs: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """:func:`area_under_curve` of the pairs' threshold curve."""
    return area_under_curve(threshold_counts(pairs, score, label))


def area_under_curve(curve: DataFrame) -> DataFrame:
    """Trapezoidal area under the ROC curve through every distinct threshold.

    Each threshold adds ``neg * (tp - pos / 2)``: the negatives at that score times the
    positives ranked above them, ties counting one half.  Dividing by P * N gives the area.
    One row (auc, positives, negatives); auc is NULL without both classes.
    """
    agg = curve.agg(F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_area"),
                    F.sum("pos").cast("bigint").alias("positives"), F.sum("neg").cast("bigint").alias("negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_area") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(auc.alias("auc"), F.coalesce("positives", F.lit(0)).alias("positives"),
                      F.coalesce("negatives", F.lit(0)).alias("negatives"))


def area_by_group(pairs: DataFrame, group: str, score: str = "score", label: str = "label") -> DataFrame:
    """ROC area of each group's pairs: (group, auc, positives, negatives), all groups in one pass.

    Rows without a group form one of their own.  The area is NULL for a group without both classes.
    """
    counts = pairs.groupBy(group, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1.0).alias("pos"), F.count_if(F.col(label) == 0.0).alias("neg"))
    ranked = running_totals(counts, [F.col("threshold").desc()], {"tp": "pos"}, [group])
    sums = ranked.groupBy(group).agg(F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_area"),
                                     F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    both = F.col("positives").cast("double") * F.col("negatives")
    return sums.select(group, F.when(both > 0, F.col("_area") / both).alias("auc"), "positives", "negatives")


def quality_by_group(scored: DataFrame, group: str, score: str = "margin") -> DataFrame:
    """(group, requests, clicks, click_rate, mean_probability, auc) of scored rows with a 0/1 label.

    ``score`` is what the rows are ranked by.
    """
    sums = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("label") == 1.0).alias("clicks"),
        F.avg("probability").alias("mean_probability"))
    areas = area_by_group(scored, group, score).select(F.col(group).alias("_group"), "auc")
    return sums.join(areas, F.col(group).eqNullSafe(F.col("_group")), "left").select(
        group, "requests", "clicks", (F.col("clicks") / F.col("requests")).alias("click_rate"), "mean_probability", "auc")
