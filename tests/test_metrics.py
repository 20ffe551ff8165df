"""Metric and threshold operators against worked cases and a brute-force search."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cases import auc, best, grid, mcc, preds, row_sweep
from faultsift.operators import holdout as ho
from faultsift.operators import metrics as mt
from faultsift.operators import thresholds as th
from faultsift.operators.ordering import ordered_positions, running_totals
from faultsift.operators.rowcut import row_cut_best

# Scores, labels and expected (threshold, MCC) per search; worked by hand.
SMALL_CASES = {
    "two_equal_optima": ([0.1, 0.2, 0.3, 0.4, 0.6, 0.8], [0, 0, 1, 0, 1, 1],
                         (0.6, 0.707107), (0.4, 0.707107), (0.200200, 0.707107), 0.888889),
    "tied_scores": ([0.2, 0.5, 0.5, 0.9], [0, 0, 1, 1], (0.9, 0.577350), (0.5, 0.577350), (0.200200, 0.577350), 0.875),
    "inverted": ([0.1, 0.9], [1, 0], (0.1, 0.0), (0.9, 0.0), (0.1, -1.0), 0.0),
    "one_class": ([0.2, 0.7], [0, 0], (0.7, 0.0), (0.7, 0.0), (0.1, 0.0), None),
}


def _counts(spark, scores, labels, run="r"):
    rows = [(run, i, float(y), s) for i, (s, y) in enumerate(zip(scores, labels))]
    return mt.score_counts(ho.holdout_set(preds(spark, rows)))


@pytest.mark.parametrize("name", sorted(SMALL_CASES))
def test_small_cases(spark, name):
    scores, labels, incl, excl, grd, want_auc = SMALL_CASES[name]
    counts = _counts(spark, scores, labels)
    got_i = th.best_cut(counts, True).first()
    got_e = th.best_cut(counts, False).first()
    got_g = th.best_grid(counts).first()
    got_a = mt.roc_auc(counts).first()["auc"]
    assert (round(got_i["threshold"], 6), round(got_i["mcc"], 6)) == incl
    assert (round(got_e["threshold"], 6), round(got_e["mcc"], 6)) == excl
    assert (round(got_g["threshold"], 6), round(got_g["mcc"], 6)) == grd
    assert (None if got_a is None else round(got_a, 6)) == want_auc


def test_blend_can_fall_below_both_inputs(spark):
    scores, labels = SMALL_CASES["two_equal_optima"][:2]
    counts = _counts(spark, scores, labels)
    row = th.blended(th.best_cut(counts, False), th.best_grid(counts), counts).first()
    assert round(row["threshold"], 6) == 0.3001
    assert round(row["mcc"], 6) == 0.333333


def test_empty_input_gives_no_threshold(spark):
    counts = _counts(spark, [], [])
    assert th.best_cut(counts, True).count() == 0
    assert th.best_grid(counts).count() == 0


def test_invalid_rows_are_left_out_and_repeats_count_once(spark):
    rows = [("r", 1, 1.0, 0.9), ("r", 1, 1.0, 0.9), ("r", 2, 0.0, 0.1), ("r", 3, 2.0, 0.5),
            ("r", 4, 0.0, float("nan")), ("r", 5, 1.0, None)]
    hs = ho.holdout_set(preds(spark, rows))
    assert sorted(r["Id"] for r in hs.collect()) == [1, 2]
    reasons = {r["Id"]: r["reason"] for r in ho.split_valid(preds(spark, rows))[1].collect()}
    assert reasons == {3: "bad_label", 4: "nan_score", 5: "short_vector"}


def test_counts_in_the_millions_do_not_overflow(spark):
    df = spark.createDataFrame([(2_000_000, 3_000_000, 1_500_000, 2_500_000)], "tp long, fp long, fn long, tn long")
    got = mt.with_mcc(df).first()["mcc"]
    assert abs(got - mcc(2_000_000, 3_000_000, 1_500_000, 2_500_000)) < 1e-12


labels_scores = st.lists(
    st.tuples(st.sampled_from([0.05, 0.1, 0.2, 0.25, 0.3, 0.35, 0.45, 0.5, 0.7, 0.9]), st.integers(0, 1)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=labels_scores)
def test_sweeps_match_brute_force(spark, data):
    scores = [s for s, _ in data]
    labels = [y for _, y in data]
    counts = _counts(spark, scores, labels).cache()
    cands = sorted(set(scores))
    for inclusive in (True, False):
        m, t, _ = best(cands, scores, labels, inclusive, highest=True)
        row = th.best_cut(counts, inclusive).first()
        assert abs(row["mcc"] - m) < 1e-9 and row["threshold"] == t
    m, t, _ = best(grid(), scores, labels, False, highest=False)
    row = th.best_grid(counts).first()
    assert abs(row["mcc"] - m) < 1e-9 and row["threshold"] == t
    a = auc(scores, labels)
    got = mt.roc_auc(counts).first()["auc"]
    assert (got is None and a is None) or abs(got - a) < 1e-12
    bm, bt, bk = row_sweep(scores, labels)
    rc = row_cut_best(counts).first()
    assert abs(rc["mcc"] - bm) < 1e-9 and rc["threshold"] == bt and rc["position"] == bk


@pytest.mark.parametrize("buckets", [1, 2, 7, 64])
def test_running_totals_do_not_depend_on_buckets(spark, buckets):
    rnd = random.Random(buckets)
    rows = [(f"r{k % 3}", float(rnd.randint(0, 200)) / 200.0, rnd.randint(0, 3), rnd.randint(0, 3)) for k in range(400)]
    df = spark.createDataFrame(rows, "run_id string, score double, pos int, neg int")
    df = df.groupBy("run_id", "score").sum("pos", "neg").toDF("run_id", "score", "pos", "neg").repartition(5)
    got = {(r.run_id, r.score): (r.cum_pos, r.cum_neg) for r in running_totals(df, ["run_id"], "score", ["pos", "neg"], buckets).collect()}
    for run in ("r0", "r1", "r2"):
        acc_p = acc_n = 0
        for r in sorted((r for r in df.collect() if r.run_id == run), key=lambda r: r.score):
            acc_p += r.pos
            acc_n += r.neg
            assert got[(run, r.score)] == (acc_p, acc_n)


def test_positions_split_heavy_ties(spark):
    rows = [("r", i, float(i % 2), 0.5 if i < 300 else i / 1000.0) for i in range(400)]
    hs = ho.holdout_set(preds(spark, rows))
    ranked = ordered_positions(hs, ["run_id"], "score", ["Id", "label"], "Id", buckets=8).collect()
    want = sorted(((r["score"], r["Id"], r["label"]) for r in hs.collect()))
    got = sorted(ranked, key=lambda r: r["position"])
    assert [r["position"] for r in got] == list(range(1, 401))
    assert [(r["score"], r["Id"], r["label"]) for r in got] == want


def test_binned_auc_is_close_to_exact(spark):
    rnd = random.Random(7)
    rows = [("r", i, float(rnd.random() < 0.1), round(rnd.random(), 4)) for i in range(3000)]
    counts = mt.score_counts(ho.holdout_set(preds(spark, rows)))
    exact = mt.roc_auc(counts).first()["auc"]
    row = mt.binned_auc(counts, 50).first()
    assert row["bins"] <= 50
    assert abs(row["auc"] - exact) <= 0.02


def test_cut_stability_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [("r", i, float(rnd.random() < 0.2), round(rnd.random(), 2)) for i in range(120)]
    hs = ho.holdout_set(preds(spark, rows))
    got = th.cut_stability(hs, resamples=3, seed=5).first()
    halves = {}
    from pyspark.sql import functions as F

    key = F.md5(F.concat_ws(":", F.lit("5"), F.col("k").cast("string"), F.col("Id").cast("string")))
    tagged = hs.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(2)))).withColumn(
        "half", (F.substring(key, 1, 1) < F.lit("8")).cast("int")
    )
    for r in tagged.collect():
        halves.setdefault((r["k"], r["half"]), []).append((r["score"], int(r["label"])))
    cuts = []
    for group in halves.values():
        scores = [s for s, _ in group]
        labels = [y for _, y in group]
        cuts.append(best(sorted(set(scores)), scores, labels, False, highest=True))
    assert got["halves"] == len(cuts)
    assert abs(got["t_min"] - min(c[1] for c in cuts)) < 1e-12
    assert abs(got["t_max"] - max(c[1] for c in cuts)) < 1e-12
    assert abs(got["mcc_mean"] - sum(c[0] for c in cuts) / len(cuts)) < 1e-9


def test_binned_auc_within_bound_on_saved_runs(spark, data_dir):
    import os

    from faultsift.plans import runs

    sf = os.path.join(data_dir, "sf0.01")
    exact = {r["run_id"]: r["auc"] for r in runs.auc_per_run(spark, sf).collect() if r["auc"] is not None}
    binned = {r["run_id"]: r for r in runs.binned_auc(spark, sf).collect()}
    assert set(binned) == set(exact)
    for run, row in binned.items():
        assert 1 <= row["bins"] <= 1000
        assert abs(row["auc"] - exact[run]) <= 0.02
