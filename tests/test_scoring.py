"""Laws of the scaled inputs and of the daily scoring run."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from starcast.plans import gold_reports
from starcast.schemas import MODEL_INPUTS


def test_scaled_inputs(spark, sf001):
    mm = gold_reports.minmax_scale(spark, sf001)
    bounds = mm.agg(*[F.min(c).alias(f"lo_{c}") for c in MODEL_INPUTS],
                    *[F.max(c).alias(f"hi_{c}") for c in MODEL_INPUTS]).first()
    assert all(0.0 <= bounds[f"lo_{c}"] and bounds[f"hi_{c}"] <= 1.0 for c in MODEL_INPUTS)
    st = gold_reports.standard_scale(spark, sf001)
    means = st.agg(*[F.avg(c).alias(c) for c in MODEL_INPUTS]).first()
    assert all(abs(means[c]) < 1e-9 for c in MODEL_INPUTS)
    assert mm.count() == st.count() == gold_reports.training_set(spark, sf001).count()
