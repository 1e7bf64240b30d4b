"""Comparing kinds of model, ranking inputs and calibration on made-up requests with a known signal."""

import math
import random

import pytest
from ctrlab.operators.calibration import calibration_table, fit_steps
from tests.helpers import requests_df
from tests.test_model_selection import requests


def pooled(pairs):
    """Merge neighbouring scores until the click rates rise: [(lowest score, rows, clicks)]."""
    blocks = []
    for score in sorted({score for score, _ in pairs}):
        labels = [label for other, label in pairs if other == score]
        blocks.append([score, len(labels), int(sum(labels))])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            _, rows, clicks = blocks.pop()
            blocks[-1][1] += rows
            blocks[-1][2] += clicks
    return [tuple(block) for block in blocks]


@pytest.mark.parametrize("partitions", [1, 6])
def test_calibration_equals_pooling_neighbours(spark, partitions):
    rng = random.Random(partitions)
    for levels in (4, 150):
        pairs = [(rng.randrange(levels) / levels, 0.0) for _ in range(500)]
        pairs = [(score, float(rng.random() < 0.2 + score / 2)) for score, _ in pairs]
        scored = spark.createDataFrame(pairs, "probability double, label double").repartition(partitions)
        assert [tuple(step) for step in fit_steps(scored)] == pooled(pairs)


def test_calibration_places_other_rows(spark):
    schema = "probability double, label double"
    fitting = spark.createDataFrame([(0.2, 0.0), (0.4, 1.0), (0.4, 0.0), (0.6, 1.0)], schema)
    test = spark.createDataFrame([(0.1, 1.0), (0.39, 0.0), (0.4, 1.0), (0.59, 0.0), (0.9, 1.0)], schema)
    assert sorted(map(tuple, calibration_table(fitting, test).collect())) == [
        (0.2, 0.0, 1, 0, 2, 1), (0.4, 0.5, 2, 1, 2, 1), (0.6, 1.0, 1, 1, 1, 1)]
    assert [row[1:] for row in calibration_table(fitting.where("label = 1"), test).collect()] == [(1.0, 2, 2, 5, 3)]
    assert calibration_table(fitting.limit(0), test).count() == 0


@pytest.fixture(scope="module")
def log(spark):
    return requests_df(spark, requests(0, 800, 4)).persist()
