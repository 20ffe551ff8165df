"""The arrival leaderboard equals the batch leaderboard and survives a stop."""

from __future__ import annotations

import os

from faultsift.plans import runs
from faultsift.streaming import arrival


def test_stream_resumes_without_double_counting(spark, data_dir, tmp_path):
    sf = os.path.join(data_dir, "sf0.001")
    df = spark.read.parquet(f"{sf}/holdout_preds.parquet")
    parts = df.randomSplit([1.0, 1.0, 1.0], seed=5)
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    parts[0].write.parquet(f"{src}/a")
    parts[0].limit(7).write.parquet(f"{src}/b")  # rows repeated in a later file
    arrival.run_stream(spark, f"{src}/*", work, files_per_batch=1, schema=df.schema)
    parts[1].write.parquet(f"{src}/c")
    parts[2].write.parquet(f"{src}/d")
    got = sorted(arrival.run_stream(spark, f"{src}/*", work, files_per_batch=1, schema=df.schema).collect())
    cols = ["run_id", "n_rows", "n_invalid", "positives", "auc", "best_t", "best_mcc"]
    want = runs.run_leaderboard(spark, sf).select(*cols)
    want = {r["run_id"]: r for r in want.collect() if r["run_id"] in {g["run_id"] for g in got}}
    assert len(got) == len(want)
    for g in got:
        w = want[g["run_id"]]
        for c in ("n_rows", "n_invalid", "positives", "best_t"):
            assert g[c] == w[c]
        for c in ("auc", "best_mcc"):
            assert (g[c] is None and w[c] is None) or abs(g[c] - w[c]) < 1e-12


def test_a_batch_measures_only_the_runs_it_touches(spark, tmp_path, monkeypatch):
    measured = []

    def measure(counts):
        measured.append({r["run_id"] for r in counts.select("run_id").distinct().collect()})
        return board_of(counts)

    board_of = arrival.leaderboard_from_counts
    monkeypatch.setattr(arrival, "leaderboard_from_counts", measure)
    counts = "run_id string, score double, ok boolean, pos long, neg long, rows long"
    first = spark.createDataFrame([(r, s, True, 1, 2, 3) for r in ("a", "b", "") for s in (0.2, 0.6)], counts)
    later = spark.createDataFrame([("b", 0.6, True, 4, 2, 6), ("b", 0.9, True, 1, 0, 1)], counts)
    work = str(tmp_path)
    arrival.publish(first, 0, work)
    before = {r["run_id"]: r for r in spark.read.parquet(arrival.newest_finished(spark, f"{work}/results")).collect()}
    for batch in (1, 1):  # a batch that stopped is given again
        arrival.publish(later, batch, work)
        found = {r["run_id"]: r for r in spark.read.parquet(arrival.newest_finished(spark, f"{work}/results")).collect()}
        assert set(found) == {"a", "b", ""} and (found["a"], found[""]) == (before["a"], before[""])
        assert (found["b"]["n_rows"], found["b"]["positives"]) == (10, 6)
    assert measured == [{"a", "b", ""}, {"b"}, {"b"}]
