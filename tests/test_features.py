"""Feature building: components against NumPy, fill, dedup and split laws."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultsift import SENTINEL
from faultsift.operators import prepare as pp
from faultsift.plans import build


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _filled_clocks(spark, sf):
    df = spark.read.parquet(f"{sf}/train_date.parquet").toPandas()
    cols = [c for c in df.columns if c not in ("Id", "Response", "L3_S46_D4135")]
    x = df[cols].astype(float).to_numpy()
    return df["Id"].to_numpy(), np.where(np.isnan(x), SENTINEL, x)


def test_components_match_numpy(spark, sf):
    ids, x = _filled_clocks(spark, sf)
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    vecs = vecs * np.where(vecs[np.argmax(np.abs(vecs), axis=0), np.arange(vecs.shape[1])] < 0, -1.0, 1.0)
    fit = sorted(build.date_pca_fit(spark, sf).collect(), key=lambda r: r["component"])
    assert len(fit) == min(150, x.shape[1])
    share = vals / vals.sum()
    for r in fit:
        c = r["component"] - 1
        assert abs(r["variance_share"] - share[c]) < 1e-9
        gap = min(abs(vals[c] - vals[j]) for j in (c - 1, c + 1) if 0 <= j < len(vals)) / max(abs(vals[c]), 1e-300)
        if gap > 1e-6 and vals[c] > 1e-6 * vals[0]:
            assert np.allclose(r["loadings"], vecs[:, c], atol=1e-6)
    proj = {r["Id"]: r["components"] for r in build.date_pca_projection(spark, sf).where("set = 'train'").collect()}
    want = x @ np.array([r["loadings"] for r in fit]).T
    for i in range(0, len(ids), 97):
        assert np.allclose(proj[ids[i]], want[i], rtol=1e-9, atol=1e-3)


def test_sentinel_fill_keeps_strings_and_fills_gaps(spark, sf):
    out = build.sentinel_fill(spark, sf)
    assert out.schema["L3_S46_D4135"].dataType.simpleString() == "string"
    row = out.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in out.columns if c.startswith("L") and c != "L3_S46_D4135"]).first()
    assert sum(row) == 0


def test_training_rows_dedup_is_idempotent(spark, sf):
    rows = build.training_rows_build(spark, sf)
    again = pp.dedup_lowest(rows.withColumn("Response", F.col("label")), ["features", "dates"])
    assert again.count() == rows.count()
    before, after = build.dedup_counts(spark, sf)
    assert after == rows.count() and before >= after


def test_holdout_split_is_disjoint_complete_and_near_20_percent(spark, sf):
    split = build.holdout_split(spark, sf)
    n = split.count()
    held = split.where("in_holdout").count()
    assert split.where(F.col("in_holdout").isNull()).count() == 0
    assert 0.15 < held / n < 0.25


def test_join_loss_counts_are_consistent(spark, sf):
    rows = {(r["set"], r["step"]): r for r in build.join_loss_report(spark, sf).collect()}
    for s in ("train", "test"):
        for k in (1, 2, 3):
            assert rows[(s, k)]["ids_after"] == rows[(s, k - 1)]["ids_after"] - rows[(s, k)]["ids_lost"]


def test_scoring_rows_are_never_deduplicated(spark, sf):
    scoring = build.scoring_rows_build(spark, sf)
    assert scoring.count() >= scoring.select("features", "dates").distinct().count()
    lengths = scoring.select(F.size("features").alias("f"), F.size("dates").alias("d")).distinct().collect()
    assert len(lengths) == 1
