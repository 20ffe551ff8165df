"""Reports and exports over saved model runs.

Every function here takes the session and the folder holding the tables
(``runs``, ``holdout_preds``, ``submission_preds``, ``sample_submission``) and
returns a DataFrame. Per-run results measure all runs in one distributed pass,
grouped by ``run_id``. Results about the newest run first fetch that run's id (one
value, chosen by stored ``run_ts``) and then scan only its rows.

Exports and the run store write under fresh folders in the session's shared
working folder unless a target is passed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultsift.functions.scores import failure_score, model_class
from faultsift.operators import holdout as ho
from faultsift.operators import metrics as mt
from faultsift.operators import thresholds as th
from faultsift.operators.ordering import ordered_positions
from faultsift.operators.rowcut import row_cut_best
from faultsift.session import fresh_dir, shared_dir, written
from faultsift.sources import exports, runs as rs
from faultsift.sources.tables import HOLDOUT_PREDS, ROSTER, RUNS, SUBMISSION_PREDS, read_table

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- inputs


def _holdout(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, HOLDOUT_PREDS)


def _submission(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SUBMISSION_PREDS)


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RUNS)


def _newest_id(spark: SparkSession, root: str) -> str | None:
    return rs.newest_run_id(_runs(spark, root))


def _newest_holdout_set(spark: SparkSession, root: str) -> DataFrame:
    return ho.holdout_set(rs.only_run(_holdout(spark, root), _newest_id(spark, root)))


def _run_ids(preds: DataFrame) -> DataFrame:
    return preds.select("run_id").distinct()


def counts_of(holdout: DataFrame) -> DataFrame:
    """Positives and negatives per run and distinct score, written once.

    Every sweep, grid and blend reads this small table several times; writing it
    to the shared checkpoint folder means the raw score rows are scanned and
    deduplicated once, and a lost executor recomputes nothing upstream of it.
    """
    shared_dir(holdout.sparkSession)
    return mt.score_counts(holdout).checkpoint()


def sweep_of(counts: DataFrame) -> DataFrame:
    """The running sums over ``counts``, written once for the curves and AUC."""
    return mt.sweep(counts).checkpoint()


def newest_scores(submission: DataFrame) -> DataFrame:
    """One score per Id: (Id, score), identical repeats once, NaN as null.

    The max makes the result one row per Id even if a run wrote two different
    rows for one unit.
    """
    s = failure_score("probabilities")
    return submission.groupBy("Id").agg(F.max(F.when(~F.isnan(s), s)).alias("score"))


def unit_scores(submission: DataFrame) -> DataFrame:
    """The highest score per run and unit, null for units without a valid one, so that
    runs with invalid scores only stay in the counts."""
    s = failure_score("probabilities")
    return submission.groupBy("run_id", "Id").agg(F.max(F.when(~F.isnan(s), s)).alias("score"))


# ---------------------------------------------------------------- reading runs


def latest_run_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Every stored holdout row of the newest run: Id, label, score."""
    rows = rs.only_run(_holdout(spark, root), _newest_id(spark, root))
    return rows.select("Id", "label", failure_score("probabilities").alias("score"))


def positive_probability(spark: SparkSession, root: str) -> DataFrame:
    """Failure score of every saved scoring row, repeats kept."""
    return _submission(spark, root).select("run_id", "Id", failure_score("probabilities").alias("score"))


def score_validation(spark: SparkSession, root: str, quarantine_to: str | None = None) -> DataFrame:
    """Invalid holdout rows per run and reason: rows and distinct ids.

    Invalid rows are kept with their reason as Parquet partitioned by reason, in
    ``quarantine_to`` or else a new folder; valid rows pass on unchanged.
    """
    _, quarantine = ho.split_valid(_holdout(spark, root))
    folder = quarantine_to or fresh_dir(spark, "quarantine")
    quarantine.write.mode("errorifexists").partitionBy("reason").parquet(folder)
    log.info("invalid rows kept in %s", folder)
    return quarantine.groupBy("run_id", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("Id").alias("distinct_ids")
    )


def run_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Saved runs newest first with row counts and the newest flagged."""
    runs = _runs(spark, root).select("run_id", "run_ts", "model")
    hold = _holdout(spark, root).groupBy("run_id").agg(F.count(F.lit(1)).alias("holdout_rows"))
    per_id = _submission(spark, root).groupBy("run_id", "Id").agg(F.count(F.lit(1)).alias("c"))
    sub = per_id.groupBy("run_id").agg(F.sum("c").alias("submission_rows"), F.count(F.lit(1)).alias("scored_ids"))
    order = Window.orderBy(F.col("run_ts").desc(), F.col("run_id").desc())
    out = (
        runs.join(hold, "run_id", "left")
        .join(sub, "run_id", "left")
        .na.fill(0, ["holdout_rows", "submission_rows", "scored_ids"])
        .withColumn("position", F.row_number().over(order))
    )
    return out.select(
        "run_id", "run_ts", "model", "holdout_rows", "submission_rows", "scored_ids",
        (F.col("position") == 1).alias("newest"), "position",
    )


def run_partitioned_write(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every known run's scoring rows to a run_id-partitioned folder, read back.

    Rows of unknown runs are dropped and identical repeats written once; each row
    carries its run's run_ts. Writing a run that already exists there fails before
    anything is written.
    """
    out = out or fresh_dir(spark, "runs")
    runs = _runs(spark, root).select("run_id", "run_ts")
    rows = _submission(spark, root).dropDuplicates(["run_id", "Id", "probabilities"])
    joined = rows.join(runs, "run_id").select("run_id", "run_ts", "Id", "probabilities")
    run_ids = [r["run_id"] for r in runs.select("run_id").collect()]
    rs.write_runs(joined, out, run_ids)
    back = rs.read_runs(spark, out)
    return back.select("run_id", "run_ts", "Id", "probabilities", failure_score("probabilities").alias("score"))


def score_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """First ``n`` scoring rows of the newest run by Id (a top-n, not a full sort)."""
    rows = rs.only_run(_submission(spark, root), _newest_id(spark, root))
    rows = rows.select("Id", "probabilities").dropDuplicates(["Id", "probabilities"])
    return rows.orderBy("Id").limit(n).select("Id", failure_score("probabilities").alias("score"), "probabilities")


# ---------------------------------------------------------------- per-run metrics


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Failures and passes in each run's holdout set, the totals every metric starts from."""
    preds = _holdout(spark, root)
    bal = mt.class_balance(ho.holdout_set(preds))
    return _run_ids(preds).join(bal, "run_id", "left").na.fill(0, ["n", "positives", "negatives"])


def confusion_at_threshold(spark: SparkSession, root: str, t: float = 0.5) -> DataFrame:
    """True and false positives and negatives of every run's holdout at one cut (score > t)."""
    preds = _holdout(spark, root)
    conf = mt.confusion_at(ho.holdout_set(preds), t)
    return _run_ids(preds).join(conf, "run_id", "left").na.fill(0, ["tp", "fp", "fn", "tn"])


def mcc_at_threshold(spark: SparkSession, root: str, t: float = 0.5) -> DataFrame:
    """Matthews correlation of every run's holdout decisions at one cut (score > t)."""
    conf = mt.with_mcc(confusion_at_threshold(spark, root, t))
    return conf.select("run_id", "mcc")


def holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of holdout rows where the model's own class equals the label, per run."""
    preds = _holdout(spark, root)
    p0 = F.try_element_at("probabilities", F.lit(1))
    rows = (
        preds.withColumn("score", failure_score("probabilities"))
        .where(ho.measurable() & p0.isNotNull() & ~F.isnan(p0))
        .dropDuplicates(["run_id", "Id", "label", "probabilities"])
        .withColumn("prediction", model_class("probabilities"))
    )
    return mt.accuracy(rows).select("run_id", "n", "accuracy", "error")


def auc_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of every run's holdout scores, ties counting half, to compare runs."""
    preds = _holdout(spark, root)
    auc = mt.roc_auc(counts_of(ho.holdout_set(preds)))
    return _run_ids(preds).join(auc, "run_id", "left").na.fill(0, ["positives", "negatives"])


def binned_auc(spark: SparkSession, root: str, max_bins: int = 1000) -> DataFrame:
    """ROC AUC of every run from at most ``max_bins`` score bins; cheaper, with a bounded error."""
    return mt.binned_auc(counts_of(ho.holdout_set(_holdout(spark, root))), max_bins)


def run_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Every run ranked by holdout AUC, with its best exclusive cut and MCC."""
    preds = _holdout(spark, root)
    swept = sweep_of(counts_of(ho.holdout_set(preds)))
    auc = mt.auc_from_sweep(swept)
    best = th.pick_best(mt.curve_from_sweep(swept, False), "threshold", True)
    invalid = ho.left_out_rows(preds).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_invalid"))
    runs = _runs(spark, root).select("run_id", "run_ts", "model")
    out = (
        runs.join(auc, "run_id", "left")
        .join(best.select("run_id", F.col("threshold").alias("best_t"), F.col("mcc").alias("best_mcc")), "run_id", "left")
        .join(invalid, "run_id", "left")
        .na.fill(0, ["positives", "negatives", "n_invalid"])
        .withColumn("n_rows", F.col("positives") + F.col("negatives"))
    )
    rank = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("run_ts").desc(), F.col("run_id").desc())
    return out.select(
        "run_id", "run_ts", "model", "n_rows", "n_invalid", "positives", "auc", "best_t", "best_mcc",
        F.row_number().over(rank).alias("rank"),
    )


def threshold_comparison_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Inclusive, exclusive, grid and blended cuts of every run, each with the MCC it reaches."""
    counts = counts_of(ho.holdout_set(_holdout(spark, root)))
    return th.all_cuts(counts, swept=sweep_of(counts))


def threshold_stability(spark: SparkSession, root: str, resamples: int = 20, seed: int = 17) -> DataFrame:
    """Per run: the tuned exclusive cut on the whole holdout beside its spread over
    seeded halves of the holdout, a check of how far a cut can be trusted."""
    shared_dir(spark)
    hs = ho.holdout_set(_holdout(spark, root)).checkpoint()
    full = th.best_cut(counts_of(hs), inclusive=False).select("run_id", F.col("threshold").alias("t_full"))
    spread = th.cut_stability(hs, resamples, seed)
    return full.join(spread, "run_id").select(
        "run_id", "t_full", F.col("halves").cast("int").alias("halves"), "t_min", "t_max", "t_mean", "t_stddev", "mcc_mean"
    )


def decision_rule_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per run: scoring units flagged by its tuned inclusive cut when applied with
    ``>=`` (as it was tuned) and with ``>``; they differ by the units scored exactly
    at the cut, which matters for scores that tie often (forest votes)."""
    cuts = written(th.best_cut(counts_of(ho.holdout_set(_holdout(spark, root))), inclusive=True), "cuts")
    per_unit = unit_scores(_submission(spark, root)).join(cuts.select("run_id", "threshold"), "run_id")
    flagged = per_unit.groupBy("run_id").agg(
        F.count("score").alias("scored"),
        F.count_if(F.col("score") >= F.col("threshold")).alias("flagged_inclusive"),
        F.count_if(F.col("score") > F.col("threshold")).alias("flagged_exclusive"),
    )
    runs = _runs(spark, root).select("run_id", "model")
    return runs.join(cuts.select("run_id", F.col("threshold").alias("t_incl")), "run_id").join(flagged, "run_id").select(
        "run_id", "model", "t_incl", "scored", "flagged_inclusive", "flagged_exclusive",
        (F.col("flagged_inclusive") - F.col("flagged_exclusive")).alias("gap"),
    )


def threshold_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Every run's scoring rows decided at that run's own best exclusive cut."""
    cuts = written(th.best_cut(counts_of(ho.holdout_set(_holdout(spark, root))), inclusive=False), "cuts")
    rows = _submission(spark, root).dropDuplicates(["run_id", "Id", "probabilities"])
    scored = rows.select("run_id", "Id", failure_score("probabilities").alias("score"))
    joined = scored.join(cuts.select("run_id", "threshold"), "run_id")
    return th.decide(joined).select("run_id", "Id", "score", "threshold", "decision")


def submission_decision_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per run: scoring units with a score, and how many its blended cut flags."""
    counts = counts_of(ho.holdout_set(_holdout(spark, root)))
    excl = th.best_cut(counts, inclusive=False)
    grid = th.best_grid(counts)
    cut = written(th.blended(excl, grid, counts).select("run_id", "threshold"), "cuts")
    return unit_scores(_submission(spark, root)).join(cut, "run_id").groupBy("run_id").agg(
        F.first("threshold").alias("threshold"),
        F.count("score").alias("scored"),
        F.count_if(F.col("score") > F.col("threshold")).alias("flagged"),
    )


# ---------------------------------------------------------------- newest run


def holdout_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of the newest run's holdout scores."""
    rid = _newest_id(spark, root)
    counts = counts_of(ho.holdout_set(rs.only_run(_holdout(spark, root), rid)))
    auc = mt.roc_auc(counts)
    newest = rs.newest_run(_runs(spark, root)).select("run_id")
    return newest.join(auc, "run_id", "left").na.fill(0, ["positives", "negatives"]).select(
        "run_id", "positives", "negatives", "auc"
    )


def mcc_curve(spark: SparkSession, root: str, inclusive: bool) -> DataFrame:
    """Confusion counts and MCC of the newest run at every distinct score used as a cut."""
    counts = counts_of(_newest_holdout_set(spark, root))
    return mt.mcc_curve(counts, inclusive).select("threshold", "tp", "fp", "fn", "tn", "mcc")


def mcc_curve_exclusive(spark: SparkSession, root: str) -> DataFrame:
    """The newest run's MCC curve with failure predicted when score > cut."""
    return mcc_curve(spark, root, inclusive=False)


def mcc_curve_inclusive(spark: SparkSession, root: str) -> DataFrame:
    """The newest run's MCC curve with failure predicted when score >= cut."""
    return mcc_curve(spark, root, inclusive=True)


def best_threshold_inclusive(spark: SparkSession, root: str) -> DataFrame:
    """The newest run's best MCC cut under score >= cut, highest cut on ties."""
    counts = counts_of(_newest_holdout_set(spark, root))
    return th.best_cut(counts, inclusive=True).drop("run_id")


def best_threshold_exclusive(spark: SparkSession, root: str) -> DataFrame:
    """The newest run's best MCC cut under score > cut, highest cut on ties."""
    counts = counts_of(_newest_holdout_set(spark, root))
    return th.best_cut(counts, inclusive=False).drop("run_id")


def best_threshold_grid(spark: SparkSession, root: str) -> DataFrame:
    """The newest run's best MCC cut among 500 grid points from 0.1 to 0.5, lowest on ties."""
    counts = counts_of(_newest_holdout_set(spark, root))
    return th.best_grid(counts).drop("run_id")


def blended_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the newest run's exclusive and grid cuts, with the MCC reached at the mean itself."""
    counts = counts_of(_newest_holdout_set(spark, root))
    return th.blended(th.best_cut(counts, False), th.best_grid(counts), counts).drop("run_id")


def row_cut_threshold(spark: SparkSession, root: str) -> DataFrame:
    """The row-by-row sweep on the newest run, beside the MCC its cut
    really reaches when applied as ``score > threshold``."""
    counts = counts_of(_newest_holdout_set(spark, root))
    best = row_cut_best(counts)
    real = th.counts_at(counts, best.select("run_id", "threshold")).select("run_id", F.col("mcc").alias("mcc_at_threshold"))
    return best.join(real, "run_id").select("run_id", "threshold", "mcc", "position", "mcc_at_threshold", "tp", "fp", "fn", "tn")


def score_order(spark: SparkSession, root: str) -> DataFrame:
    """The newest run's holdout rows ranked by ascending score (then Id, label), as a sweep reads them."""
    hs = _newest_holdout_set(spark, root)
    ranked = ordered_positions(hs, ["run_id"], "score", ["Id", "label"], "Id")
    return ranked.select("position", "Id", "label", "score")


def latest_run_report(spark: SparkSession, root: str) -> DataFrame:
    """One row: the newest run's holdout AUC and its four tuned cuts with MCC."""
    rid = _newest_id(spark, root)
    counts = counts_of(ho.holdout_set(rs.only_run(_holdout(spark, root), rid)))
    swept = sweep_of(counts)
    auc = mt.auc_from_sweep(swept)
    cuts = th.all_cuts(counts, swept=swept)
    newest = rs.newest_run(_runs(spark, root)).select("run_id")
    out = newest.join(auc, "run_id", "left").join(cuts, "run_id", "left").na.fill(0, ["positives", "negatives"])
    return out.select(
        "run_id",
        (F.col("positives") + F.col("negatives")).alias("n_rows"),
        "positives", "auc", "t_incl", "mcc_incl", "t_excl", "mcc_excl", "t_grid", "mcc_grid", "t_blend", "mcc_blend",
    )


# ---------------------------------------------------------------- roster and exports


def roster_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Newest run's score on every roster Id, matched by key."""
    sub = rs.only_run(_submission(spark, root), _newest_id(spark, root))
    roster = read_table(spark, root, ROSTER).select("Id")
    out = roster.join(newest_scores(sub), "Id", "left")
    return out.select("Id", "score", F.col("score").isNotNull().alias("has_score"))


def probability_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Newest run's failure probability per roster Id, written as CSV with header."""
    aligned = roster_alignment(spark, root).select("Id", F.col("score").alias("probability"))
    out = out or fresh_dir(spark, "probabilities")
    return exports.probability_csv(aligned, out)


def decision_export(spark: SparkSession, root: str, t: float = 0.5, out: str | None = None) -> DataFrame:
    """Newest run's 0/1 decision at cut ``t`` per roster Id, written as gzip CSV."""
    aligned = roster_alignment(spark, root).withColumn("threshold", F.lit(float(t)))
    decided = th.decide(aligned, out="Response").select("Id", "Response")
    out = out or fresh_dir(spark, "decisions")
    return exports.decision_csv(decided, out)


def decision_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Newest run's decisions for every roster Id at the blended cut of its holdout.

    Writes AUC and the exclusive, grid and blended cuts with their MCC as one row to
    the folder ``<out>-report``, then ``Id,Response`` as gzip CSV to ``out``. The cut is
    one number, so it is fetched and applied as a literal rather than joined to every row.
    """
    out = out or fresh_dir(spark, "decisions")
    latest_run_report(spark, root).write.mode("errorifexists").parquet(f"{out}-report")
    report = spark.read.parquet(f"{out}-report").first()
    t = None if report is None else report["t_blend"]
    aligned = roster_alignment(spark, root).withColumn("threshold", F.lit(t).cast("double"))
    decided = th.decide(aligned, out="Response").select("Id", "Response")
    return exports.decision_csv(decided, out)


def run_vote_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One decision per roster Id by majority of all runs, each voting at its own blended cut.

    A run without measurable holdout rows has no cut and does not vote; an Id without votes
    gets no decision. Writes ``Id,Response`` as gzip CSV to ``out`` or else a new folder.
    """
    counts = counts_of(ho.holdout_set(_holdout(spark, root)))
    blend = th.blended(th.best_cut(counts, inclusive=False), th.best_grid(counts), counts)
    cuts = written(blend.select("run_id", "threshold"), "cuts")
    votes = unit_scores(_submission(spark, root)).join(cuts, "run_id").groupBy("Id").agg(
        F.count("score").cast("int").alias("votes"),
        F.count_if(F.col("score") > F.col("threshold")).cast("int").alias("failure_votes"),
    )
    roster = read_table(spark, root, ROSTER).select("Id")
    counted = roster.join(votes, "Id", "left").na.fill(0, ["votes", "failure_votes"])
    majority = (2 * F.col("failure_votes") > F.col("votes")).cast("int")
    result = written(counted.withColumn("Response", F.when(F.col("votes") > 0, majority)), "votes")
    exports.decision_csv(result, out or fresh_dir(spark, "vote-decisions"))
    return result
