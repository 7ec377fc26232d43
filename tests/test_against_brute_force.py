"""Tests for analyses not expressible in SQL: samples, sketches, clusters and persisted charts."""

import math

import numpy as np
from staymart.catalogue import QUERIES
from staymart.sources.tables import read_table


def test_trimmed_density_integrates_to_approximately_one(spark, sample_market):
    curve_df = QUERIES["price_density_curve"](spark, sample_market).filter(
        "variant = 'trimmed'"
    )
    x, density = zip(*curve_df.sort("point").select("x", "density").collect())
    assert math.isclose(np.trapezoid(density, x), 1, abs_tol=0.03)
