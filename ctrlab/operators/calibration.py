"""Turning a model's scores into click rates that hold (isotonic calibration).

The correction is the non-decreasing step function with the least squared error.  Plot clicks so
far against requests so far, by ascending score: its steps are the sides of that curve's lower
convex hull.  A corner of the whole hull is also a corner of the hull of any part it lies in, so
every task reduces its range of scores to a few corners, and one short pass joins them.  All sums
are whole numbers, so equal rates are recognised as equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrlab.operators.metrics import score_counts
from ctrlab.operators.ranking import running_totals

Point = tuple[int, int, float | None]


class Step(NamedTuple):
    """A corrected value: it holds from ``start`` up to the start of the next step."""

    start: float
    requests: int
    clicks: int


def add_corner(hull: list[Point], point: Point) -> None:
    """Add the next point (requests before, clicks before, score) to a lower convex hull."""
    while len(hull) > 1:
        (x0, y0, _), (x1, y1, _) = hull[-2:]
        if (x1 - x0) * (point[1] - y0) > (y1 - y0) * (point[0] - x0):
            break
        hull.pop()
    hull.append(point)


def _corners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: list[Point] = []
    hull: list[Point] = []
    for batch in batches:
        for point in zip(*(batch.column(name).to_pylist() for name in ("x", "y", "score"))):
            # A task may hold several ranges, in any order.
            if hull and point[0] < hull[-1][0]:
                found, hull = found + hull, []
            add_corner(hull, point)
    found += hull
    x, y, score = zip(*found) if found else ((), (), ())
    yield pa.RecordBatch.from_arrays(
        [pa.array(x, pa.int64()), pa.array(y, pa.int64()), pa.array(score, pa.float64())], names=["x", "y", "score"])


def fit_steps(scored: DataFrame, score: str = "probability", label: str = "label") -> list[Step]:
    """Steps of the correction by ascending score; none without rows.

    Their number grows with about the cube root of the rows, so the driver can hold them.
    """
    counts = score_counts(scored, score, label).select("threshold", (F.col("pos") + F.col("neg")).alias("n"), "pos")
    totals = running_totals(counts, [F.col("threshold")], {"requests": "n", "clicks": "pos"})
    starts = totals.select((F.col("requests") - F.col("n")).alias("x"), (F.col("clicks") - F.col("pos")).alias("y"),
                           F.col("threshold").alias("score"))
    corners = sorted(map(tuple, starts.mapInArrow(_corners, "x long, y long, score double").collect()))
    end = scored.agg(F.count(F.lit(1)), F.count_if(F.col(label) == 1.0)).first()
    hull: list[Point] = []
    for point in [*corners, (*end, None)] if corners else []:
        add_corner(hull, point)
    return [Step(score, x1 - x0, y1 - y0) for (x0, y0, score), (x1, y1, _) in zip(hull, hull[1:])]


def step_of(df: DataFrame, steps: Iterable[Step], score: str = "probability", out: str = "step") -> DataFrame:
    """Add the position of the step that each row's score falls in; the first also holds below its start."""
    inner = [step.start for step in steps][1:]
    if not inner:
        return df.withColumn(out, F.lit(0))
    cut = Bucketizer(splits=[float("-inf"), *inner, float("inf")], inputCol=score, outputCol=out)
    return cut.transform(df).withColumn(out, F.col(out).cast("int"))


def calibration_table(fitting: DataFrame, test: DataFrame, score: str = "probability", label: str = "label") -> DataFrame:
    """(from_probability, calibrated, requests, clicks, test_requests, test_clicks) of the correction.

    It is fitted on ``fitting``; ``test`` shows how it does on other rows.
    """
    steps = fit_steps(fitting, score, label)
    seen = step_of(test, steps, score).groupBy("step").agg(F.count(F.lit(1)), F.count_if(F.col(label) == 1.0))
    tested = {step: (requests, clicks) for step, requests, clicks in seen.collect()}
    return fitting.sparkSession.createDataFrame(
        [(step.start, step.clicks / step.requests, step.requests, step.clicks, *tested.get(k, (0, 0))) for k, step in enumerate(steps)],
        "from_probability double, calibrated double, requests bigint, clicks bigint, test_requests bigint, test_clicks bigint")
