import os

import numpy as np
import pytest
from tidemark.operators.models import logistic_optimum, segment


def test_optimum_with_one_class_or_none(spark):
    df = spark.createDataFrame([(1.0, True), (2.0, True), (3.0, None)], "x double, y boolean")
    assert logistic_optimum(df, ["x"], "y") == [float("inf"), 0.0]
    assert logistic_optimum(df.where("y is null"), ["x"], "y") is None


def test_few_points_are_their_own_segments(spark):
    df = spark.createDataFrame([(1.0, 2.0)] * 3 + [(1.0, 3.0)], "a double, b double")
    got = {(r.a, r.b): r.s for r in segment(df, ["a", "b"], 4, "s").collect()}
    assert sorted(got.values()) == [1, 2]
    assert segment(df.where("false"), ["a", "b"], 4, "s").count() == 0
