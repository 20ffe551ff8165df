"""Binned AUC from counts that are too large to be rows."""

import pytest

from faultsift.operators.metrics import binned_auc


@pytest.mark.parametrize("max_bins", [2, 1000])
def test_a_score_may_have_billions_of_positives(spark, max_bins):
    many = 5_000_000_000
    rows = [("r", 0.2, many, 3 * many), ("r", 0.8, 3 * many, many)]
    found = binned_auc(spark.createDataFrame(rows, "run_id string, score double, pos long, neg long"), max_bins).first()
    exact = (3 * 3 + 0.5 * (3 + 3)) / 16
    assert found.auc == pytest.approx(exact if max_bins > 2 else 0.5)
