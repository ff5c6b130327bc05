"""Tests for marker statistics against hand-computed values and the standard library."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cytoweave.functions.statistics import bonferroni, log_two_sided_p


def test_log_two_sided_p_is_accurate_from_zero_to_beyond_underflow(spark):
    z_scores = [*np.linspace(-36, 36, 289).tolist(), 2.8284, 2.8285]
    scores_df = spark.createDataFrame([(z,) for z in [*z_scores, 5000.0]], "z double")
    log_p_by_z = dict(scores_df.select("z", log_two_sided_p(F.col("z"))).collect())
    assert [log_p_by_z[z] for z in z_scores] == pytest.approx(
        [math.log(math.erfc(abs(z) / 2**0.5)) for z in z_scores], abs=1e-11
    )
    assert log_p_by_z[5000.0] == pytest.approx(
        -(5000.0**2) / 2 - math.log(5000 * math.sqrt(math.pi / 2)), abs=1e-6
    )


def test_adjusted_p_values_are_capped_and_flushed_to_zero(spark):
    adjusted_df = spark.range(1).select(
        *(
            bonferroni(F.lit(value), F.lit(1000))
            for value in (0.0, 5.0, 302.0, 304.0, 1e6)
        )
    )
    assert list(adjusted_df.first()) == pytest.approx([1, 1e-2, 1e-299, 0, 0], abs=0)
