"""Station reports, side features, votes, CSV import and out-of-fold decisions."""

from __future__ import annotations

import os

import pytest

from cases import counts_at
from faultsift.plans import runs, stations
from faultsift.sources.csv_import import import_report


def save(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")


def test_station_rates_against_hand_counts(spark, tmp_path):
    nan = float("nan")
    rows = [(1, 1.0, None, None, 1), (2, nan, 2.0, None, 0), (3, None, nan, None, 1)]
    schema = "Id long, L0_S1_F2 double, L0_S1_F4 double, L3_S29_F6 double, Response int"
    save(spark.createDataFrame(rows, schema), tmp_path, "train_numeric")
    found = [tuple(r) for r in stations.station_failure_report(spark, str(tmp_path)).orderBy("station").collect()]
    assert found == [("L0_S1", 2, 1, 0.5, 1, 1, 1.0), ("L3_S29", 0, 0, None, 3, 2, 2 / 3)]


def test_side_features_against_one_sorted_list(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    found = {(r["set"], r["Id"]): r for r in stations.side_features_job(spark, root, str(tmp_path / "o")).collect()}
    units = []
    for part in ("train", "test"):
        for r in spark.read.parquet(f"{root}/{part}_date.parquet").collect():
            clocks = {c: v for c, v in r.asDict().items() if c not in ("Id", "L3_S46_D4135") and v is not None and v == v}
            units.append((part, r["Id"], clocks))
    assert len(found) == len(units)
    started = sorted((min(c.values()), i, part == "test") for part, i, c in units if c)
    place = {("test" if t else "train", i): k for k, (_, i, t) in enumerate(started)}
    for part, i, clocks in units:
        row = found[part, i]
        assert row["n_stations"] == len({c.rsplit("_", 1)[0] for c in clocks})
        assert row["line_mask"] == sum({1 << int(c[1]) for c in clocks})
        if not clocks:
            assert row["start_time"] is None and row["id_diff_prev"] is None and row["same_start_count"] is None
            continue
        k = place[part, i]
        assert row["id_diff_prev"] == (i - started[k - 1][1] if k else None)
        assert row["id_diff_next"] == (started[k + 1][1] - i if k + 1 < len(started) else None)
        assert row["same_start_count"] == sum(s[0] * 10 // 1 == started[k][0] * 10 // 1 for s in started)
        times = sorted(clocks.values())
        steps = [b - a for a, b in zip(times, times[1:])]
        assert row["max_gap"] == (max(steps) if steps else None)
        assert row["mean_step"] == (pytest.approx(sum(steps) / len(steps)) if steps else None)


def test_majority_of_runs_decides(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    cuts = {r["run_id"]: r["t_blend"] for r in runs.threshold_comparison_per_run(spark, root).collect()}
    votes = {}
    for r in runs.unit_scores(spark.read.parquet(f"{root}/submission_preds.parquet")).collect():
        if r["score"] is not None and r["run_id"] in cuts:
            votes.setdefault(r["Id"], []).append(r["score"] > cuts[r["run_id"]])
    for r in runs.run_vote_job(spark, root, str(tmp_path / "v")).collect():
        own = votes.get(r["Id"], [])
        assert (r["votes"], r["failure_votes"]) == (len(own), sum(own))
        assert r["Response"] == (int(2 * sum(own) > len(own)) if own else None)


def test_faulty_csv_lines_are_set_aside(spark, tmp_path):
    # Made-up lines: a text in a number column, one too short, one too long, one repeated.
    lines = ["Id,L0_S0_F0,Response", "1,0.5,0", "2,x,0", "3", "4,1,1,9", "5,,1", "5,,1"]
    (tmp_path / "raw.csv").write_text("\n".join(lines))
    out = str(tmp_path / "o")
    report = import_report(spark, {"units": str(tmp_path / "raw.csv")}, out).orderBy("position").collect()
    assert [tuple(r)[1:] for r in report] == [
        ("Id", 1, "bigint", 3, 1.0, 5.0, 3), ("L0_S0_F0", 2, "double", 1, 0.5, 0.5, 3), ("Response", 3, "int", 3, 0.0, 1.0, 3),
    ]
    aside = spark.read.parquet(f"{out}/quarantine").collect()
    assert {(r["table_name"], r["line"]) for r in aside} == {("units", "2,x,0"), ("units", "3"), ("units", "4,1,1,9")}
