"""Exports and the run store: written files read back equal, and runs are never rewritten."""

from __future__ import annotations

import gzip
import glob
import os

import pytest

from faultsift.plans import runs


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _csv_rows(spark, path):
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def test_probability_csv_round_trip(spark, sf, tmp_path):
    out = str(tmp_path / "p")
    got = runs.probability_export(spark, sf, out=out)
    back = _csv_rows(spark, out)
    assert back.columns == ["Id", "probability"]
    want = {(str(r["Id"]), None if r["probability"] is None else repr(r["probability"])) for r in got.collect()}
    have = {(r["Id"], r["probability"]) for r in back.collect()}
    assert {i for i, _ in have} == {i for i, _ in want}
    for (i, p), (j, q) in zip(sorted(have), sorted(want)):
        assert i == j and ((p is None and q is None) or float(p) == float(q))


def test_decision_csv_is_gzip_with_header(spark, sf, tmp_path):
    out = str(tmp_path / "d")
    got = runs.decision_export(spark, sf, out=out)
    parts = [p for p in glob.glob(os.path.join(out, "part-*")) if os.path.getsize(p) > 0]
    assert parts and all(p.endswith(".csv.gz") for p in parts)
    with gzip.open(parts[0], "rt") as fh:
        assert fh.readline().strip() == "Id,Response"
    assert _csv_rows(spark, out).count() == got.count()


def test_partitioned_write_refuses_an_existing_run(spark, sf, tmp_path):
    out = str(tmp_path / "runs")
    first = runs.run_partitioned_write(spark, sf, out=out)
    n = first.count()
    with pytest.raises(FileExistsError):
        runs.run_partitioned_write(spark, sf, out=out)
    assert spark.read.parquet(out).count() == n
