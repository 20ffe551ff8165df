"""Reference SQL for the run reports, written for DuckDB over the same tables
registered as views under their table names.

Each constant states, as plain SQL over the whole tables, what the matching
function in ``faultsift.plans.runs`` returns; the test suite runs both and
compares. The SQL favours clarity (global windows, brute-force grids) over scale;
the Spark versions are the ones built to scale.
"""

from __future__ import annotations


def _mcc(tp: str = "tp", fp: str = "fp", fn: str = "fn", tn: str = "tn") -> str:
    tp, fp, fn, tn = (f"CAST({c} AS DOUBLE)" for c in (tp, fp, fn, tn))
    den = f"({tp} + {fp}) * ({tp} + {fn}) * ({tn} + {fp}) * ({tn} + {fn})"
    return f"CASE WHEN {den} = 0 THEN 0.0 ELSE ({tp} * {tn} - {fp} * {fn}) / sqrt({den}) END"


MCC = _mcc()

NEWEST = "(SELECT run_id FROM runs ORDER BY run_ts DESC, run_id DESC LIMIT 1)"

# Measurable holdout rows of every run, identical repeats once.
HOLDOUT_SET = """
hs AS (
  SELECT DISTINCT run_id, Id, label, probabilities, probabilities[2] AS score
  FROM holdout_preds
  WHERE probabilities[2] IS NOT NULL AND NOT isnan(probabilities[2]) AND label IN (0, 1)
)"""

# Counts per distinct score and running sums in ascending score order.
SWEEP = """
sc AS (
  SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM hs GROUP BY run_id, score
),
sw AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
         sum(pos) OVER (PARTITION BY run_id) AS tot_pos, sum(neg) OVER (PARTITION BY run_id) AS tot_neg
  FROM sc
  WINDOW w AS (PARTITION BY run_id ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

CURVES = f"""
ex AS (
  SELECT run_id, score AS threshold, tot_pos - cum_pos AS tp, tot_neg - cum_neg AS fp, cum_pos AS fn, cum_neg AS tn
  FROM sw
),
exm AS (SELECT *, {MCC} AS mcc FROM ex),
inc AS (
  SELECT run_id, score AS threshold, tot_pos - cum_pos + pos AS tp, tot_neg - cum_neg + neg AS fp,
         cum_pos - pos AS fn, cum_neg - neg AS tn
  FROM sw
),
inm AS (SELECT *, {MCC} AS mcc FROM inc),
ex_best AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT m.*, row_number() OVER (PARTITION BY m.run_id ORDER BY m.threshold DESC) AS r
    FROM exm m JOIN (SELECT run_id, max(mcc) AS b FROM exm GROUP BY run_id) USING (run_id)
    WHERE m.mcc >= b - 1e-12) WHERE r = 1
),
in_best AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT m.*, row_number() OVER (PARTITION BY m.run_id ORDER BY m.threshold DESC) AS r
    FROM inm m JOIN (SELECT run_id, max(mcc) AS b FROM inm GROUP BY run_id) USING (run_id)
    WHERE m.mcc >= b - 1e-12) WHERE r = 1
),
grid AS (SELECT CAST(i AS INTEGER) AS grid_index, 0.1 + CAST(i AS DOUBLE) * (0.4 / 499) AS threshold FROM range(500) t(i)),
cells AS (
  SELECT run_id, (SELECT count(*) FROM grid g WHERE g.threshold < sc.score) AS cell, sum(pos) AS p, sum(neg) AS n
  FROM sc GROUP BY ALL
),
pts AS (SELECT run_id, CAST(unnest(range(500)) AS INTEGER) AS grid_index FROM (SELECT DISTINCT run_id FROM sc)),
tot AS (SELECT run_id, sum(pos) AS all_p, sum(neg) AS all_n FROM sc GROUP BY run_id),
gc AS (
  SELECT q.run_id, q.grid_index, g.threshold,
         t.all_p - sum(coalesce(c.p, 0)) OVER w AS tp, t.all_n - sum(coalesce(c.n, 0)) OVER w AS fp,
         sum(coalesce(c.p, 0)) OVER w AS fn, sum(coalesce(c.n, 0)) OVER w AS tn
  FROM pts q JOIN tot t USING (run_id) JOIN grid g USING (grid_index)
  LEFT JOIN cells c ON c.run_id = q.run_id AND c.cell = q.grid_index
  WINDOW w AS (PARTITION BY q.run_id ORDER BY q.grid_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
gm AS (SELECT *, {MCC} AS mcc FROM gc),
grid_best AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT m.*, row_number() OVER (PARTITION BY m.run_id ORDER BY m.grid_index ASC) AS r
    FROM gm m JOIN (SELECT run_id, max(mcc) AS b FROM gm GROUP BY run_id) USING (run_id)
    WHERE m.mcc >= b - 1e-12) WHERE r = 1
),
bl_cut AS (
  SELECT e.run_id, e.threshold AS t_excl, g.threshold AS t_grid, (e.threshold + g.threshold) / 2 AS threshold
  FROM ex_best e JOIN grid_best g USING (run_id)
),
bl AS (
  SELECT c.run_id, c.t_excl, c.t_grid, c.threshold,
         sum(s.pos) FILTER (WHERE s.score > c.threshold) AS tp_, sum(s.neg) FILTER (WHERE s.score > c.threshold) AS fp_,
         sum(s.pos) FILTER (WHERE s.score <= c.threshold) AS fn_, sum(s.neg) FILTER (WHERE s.score <= c.threshold) AS tn_
  FROM bl_cut c JOIN sc s USING (run_id)
  GROUP BY c.run_id, c.t_excl, c.t_grid, c.threshold
),
bl_best AS (
  SELECT run_id, t_excl, t_grid, threshold, coalesce(tp_, 0) AS tp, coalesce(fp_, 0) AS fp,
         coalesce(fn_, 0) AS fn, coalesce(tn_, 0) AS tn
  FROM bl
),
blm AS (SELECT *, {MCC} AS mcc FROM bl_best),
auc AS (
  SELECT run_id, max(tot_pos) AS positives, max(tot_neg) AS negatives,
         CASE WHEN max(tot_pos) * max(tot_neg) > 0
              THEN sum(pos * (cum_neg - neg / 2.0)) / (CAST(max(tot_pos) AS DOUBLE) * max(tot_neg)) END AS auc
  FROM sw GROUP BY run_id
)"""

_WITH = f"WITH {HOLDOUT_SET},{SWEEP},{CURVES}"

CLASS_BALANCE = f"""{_WITH}
SELECT r.run_id, count(h.Id) AS n, count(h.Id) FILTER (WHERE h.label = 1) AS positives,
       count(h.Id) FILTER (WHERE h.label = 0) AS negatives
FROM (SELECT DISTINCT run_id FROM holdout_preds) r LEFT JOIN hs h USING (run_id)
GROUP BY r.run_id"""

CONFUSION_AT_HALF = f"""{_WITH}
SELECT r.run_id,
       count(h.Id) FILTER (WHERE h.score > 0.5 AND h.label = 1) AS tp,
       count(h.Id) FILTER (WHERE h.score > 0.5 AND h.label = 0) AS fp,
       count(h.Id) FILTER (WHERE h.score <= 0.5 AND h.label = 1) AS fn,
       count(h.Id) FILTER (WHERE h.score <= 0.5 AND h.label = 0) AS tn
FROM (SELECT DISTINCT run_id FROM holdout_preds) r LEFT JOIN hs h USING (run_id)
GROUP BY r.run_id"""

MCC_AT_HALF = f"""WITH c AS ({CONFUSION_AT_HALF})
SELECT run_id, {MCC} AS mcc FROM c"""

HOLDOUT_ACCURACY = """
WITH v AS (
  SELECT DISTINCT run_id, Id, label, probabilities FROM holdout_preds
  WHERE probabilities[2] IS NOT NULL AND NOT isnan(probabilities[2]) AND label IN (0, 1)
    AND probabilities[1] IS NOT NULL AND NOT isnan(probabilities[1])
)
SELECT run_id, count(*) AS n,
       avg(CASE WHEN (CASE WHEN probabilities[2] > probabilities[1] THEN 1.0 ELSE 0.0 END) = label
                THEN 1.0 ELSE 0.0 END) AS accuracy,
       1.0 - avg(CASE WHEN (CASE WHEN probabilities[2] > probabilities[1] THEN 1.0 ELSE 0.0 END) = label
                      THEN 1.0 ELSE 0.0 END) AS error
FROM v GROUP BY run_id"""

AUC_PER_RUN = f"""{_WITH}
SELECT r.run_id, coalesce(a.positives, 0) AS positives, coalesce(a.negatives, 0) AS negatives, a.auc
FROM (SELECT DISTINCT run_id FROM holdout_preds) r LEFT JOIN auc a USING (run_id)"""

HOLDOUT_AUC = f"""{_WITH}
SELECT r.run_id, coalesce(a.positives, 0) AS positives, coalesce(a.negatives, 0) AS negatives, a.auc
FROM (SELECT {NEWEST} AS run_id) r LEFT JOIN auc a USING (run_id)"""

MCC_CURVE_EXCLUSIVE = f"""{_WITH}
SELECT threshold, tp, fp, fn, tn, mcc FROM exm WHERE run_id = {NEWEST}"""

MCC_CURVE_INCLUSIVE = f"""{_WITH}
SELECT threshold, tp, fp, fn, tn, mcc FROM inm WHERE run_id = {NEWEST}"""

BEST_THRESHOLD_INCLUSIVE = f"""{_WITH}
SELECT threshold, mcc, tp, fp, fn, tn FROM in_best WHERE run_id = {NEWEST}"""

BEST_THRESHOLD_EXCLUSIVE = f"""{_WITH}
SELECT threshold, mcc, tp, fp, fn, tn FROM ex_best WHERE run_id = {NEWEST}"""

BEST_THRESHOLD_GRID = f"""{_WITH}
SELECT grid_index, threshold, mcc, tp, fp, fn, tn FROM grid_best WHERE run_id = {NEWEST}"""

BLENDED_THRESHOLD = f"""{_WITH}
SELECT t_excl, t_grid, threshold, mcc, tp, fp, fn, tn FROM blm WHERE run_id = {NEWEST}"""

THRESHOLD_COMPARISON_PER_RUN = f"""{_WITH}
SELECT i.run_id, i.threshold AS t_incl, i.mcc AS mcc_incl, e.threshold AS t_excl, e.mcc AS mcc_excl,
       g.threshold AS t_grid, g.mcc AS mcc_grid, b.threshold AS t_blend, b.mcc AS mcc_blend
FROM in_best i JOIN ex_best e USING (run_id) JOIN grid_best g USING (run_id) JOIN blm b USING (run_id)"""

LATEST_RUN_REPORT = f"""{_WITH}
SELECT r.run_id, coalesce(a.positives + a.negatives, 0) AS n_rows, coalesce(a.positives, 0) AS positives, a.auc,
       i.threshold AS t_incl, i.mcc AS mcc_incl, e.threshold AS t_excl, e.mcc AS mcc_excl,
       g.threshold AS t_grid, g.mcc AS mcc_grid, b.threshold AS t_blend, b.mcc AS mcc_blend
FROM (SELECT {NEWEST} AS run_id) r
LEFT JOIN auc a USING (run_id) LEFT JOIN in_best i USING (run_id) LEFT JOIN ex_best e USING (run_id)
LEFT JOIN grid_best g USING (run_id) LEFT JOIN blm b USING (run_id)"""

RUN_LEADERBOARD = f"""{_WITH},
bad AS (
  SELECT run_id, count(*) AS n_invalid FROM (
    SELECT DISTINCT run_id, Id, label, probabilities FROM holdout_preds
    WHERE NOT (probabilities[2] IS NOT NULL AND NOT isnan(probabilities[2]) AND label IN (0, 1))
       OR probabilities IS NULL OR len(probabilities) < 2 OR label IS NULL)
  GROUP BY run_id
),
j AS (
  SELECT r.run_id, r.run_ts, r.model, coalesce(a.positives, 0) + coalesce(a.negatives, 0) AS n_rows,
         coalesce(b.n_invalid, 0) AS n_invalid, coalesce(a.positives, 0) AS positives, a.auc,
         e.threshold AS best_t, e.mcc AS best_mcc
  FROM runs r LEFT JOIN auc a USING (run_id) LEFT JOIN ex_best e USING (run_id) LEFT JOIN bad b USING (run_id)
)
SELECT *, CAST(row_number() OVER (ORDER BY auc DESC NULLS LAST, run_ts DESC, run_id DESC) AS INTEGER) AS rank FROM j"""

SUBMISSION_DECISION_COUNTS = f"""{_WITH},
s AS (
  SELECT DISTINCT run_id, Id, CASE WHEN NOT isnan(probabilities[2]) THEN probabilities[2] END AS score
  FROM submission_preds
)
SELECT b.run_id, b.threshold, count(DISTINCT s.Id) FILTER (WHERE s.score IS NOT NULL) AS scored,
       count(DISTINCT s.Id) FILTER (WHERE s.score > b.threshold) AS flagged
FROM blm b JOIN s USING (run_id) GROUP BY b.run_id, b.threshold"""

THRESHOLD_DECISIONS = f"""{_WITH},
s AS (SELECT DISTINCT run_id, Id, probabilities FROM submission_preds)
SELECT s.run_id, s.Id, s.probabilities[2] AS score, e.threshold,
       CASE WHEN s.probabilities[2] IS NULL OR isnan(s.probabilities[2]) THEN NULL
            WHEN s.probabilities[2] > e.threshold THEN 1 ELSE 0 END AS decision
FROM s JOIN ex_best e USING (run_id)"""

LATEST_RUN_HOLDOUT = f"""
SELECT Id, label, probabilities[2] AS score FROM holdout_preds WHERE run_id = {NEWEST}"""

POSITIVE_PROBABILITY = """
SELECT run_id, Id, probabilities[2] AS score FROM submission_preds"""

SCORE_VALIDATION = """
WITH t AS (
  SELECT run_id, Id,
         CASE WHEN probabilities IS NULL OR len(probabilities) < 2 THEN 'short_vector'
              WHEN probabilities[2] IS NULL THEN 'null_score'
              WHEN isnan(probabilities[2]) THEN 'nan_score'
              WHEN probabilities[2] < 0 OR probabilities[2] > 1 THEN 'out_of_range'
              WHEN label IS NULL OR label NOT IN (0, 1) THEN 'bad_label' END AS reason
  FROM holdout_preds
)
SELECT run_id, reason, count(*) AS rows, count(DISTINCT Id) AS distinct_ids
FROM t WHERE reason IS NOT NULL GROUP BY run_id, reason"""

RUN_CATALOG = """
WITH h AS (SELECT run_id, count(*) AS holdout_rows FROM holdout_preds GROUP BY run_id),
     s AS (SELECT run_id, count(*) AS submission_rows, count(DISTINCT Id) AS scored_ids FROM submission_preds GROUP BY run_id),
     j AS (
       SELECT r.run_id, r.run_ts, r.model, coalesce(h.holdout_rows, 0) AS holdout_rows,
              coalesce(s.submission_rows, 0) AS submission_rows, coalesce(s.scored_ids, 0) AS scored_ids,
              CAST(row_number() OVER (ORDER BY r.run_ts DESC, r.run_id DESC) AS INTEGER) AS position
       FROM runs r LEFT JOIN h USING (run_id) LEFT JOIN s USING (run_id))
SELECT run_id, run_ts, model, holdout_rows, submission_rows, scored_ids, position = 1 AS newest, position FROM j"""

SCORE_ORDER = f"""{_WITH}
SELECT row_number() OVER (ORDER BY score, Id, label) AS position, Id, label, score
FROM hs WHERE run_id = {NEWEST}"""

SCORE_PREVIEW = f"""
SELECT Id, probabilities[2] AS score, probabilities FROM (
  SELECT DISTINCT Id, probabilities FROM submission_preds WHERE run_id = {NEWEST})
ORDER BY Id LIMIT 10"""

ROSTER_ALIGNMENT = f"""
WITH s AS (
  SELECT Id, max(CASE WHEN isnan(probabilities[2]) THEN NULL ELSE probabilities[2] END) AS score
  FROM submission_preds WHERE run_id = {NEWEST} GROUP BY Id)
SELECT r.Id, s.score, s.score IS NOT NULL AS has_score FROM sample_submission r LEFT JOIN s USING (Id)"""

PROBABILITY_EXPORT = f"""
WITH a AS ({ROSTER_ALIGNMENT})
SELECT Id, score AS probability FROM a"""

DECISION_EXPORT = f"""
WITH a AS ({ROSTER_ALIGNMENT})
SELECT Id, CASE WHEN score IS NULL THEN NULL WHEN score > 0.5 THEN 1 ELSE 0 END AS Response FROM a"""

DECISION_JOB = f"""{_WITH},
cut AS (SELECT threshold FROM blm WHERE run_id = {NEWEST}),
a AS ({ROSTER_ALIGNMENT})
SELECT a.Id, CASE WHEN a.score IS NULL OR (SELECT count(*) FROM cut) = 0 THEN NULL
                  WHEN a.score > (SELECT threshold FROM cut) THEN 1 ELSE 0 END AS Response
FROM a"""

RUN_PARTITIONED_WRITE = """
SELECT DISTINCT s.run_id, r.run_ts, s.Id, s.probabilities, s.probabilities[2] AS score
FROM submission_preds s JOIN runs r USING (run_id)"""

DECISION_RULE_GAP = f"""{_WITH},
s AS (
  SELECT DISTINCT run_id, Id, probabilities[2] AS score FROM submission_preds
  WHERE probabilities[2] IS NOT NULL AND NOT isnan(probabilities[2])
),
f AS (
  SELECT b.run_id, b.threshold, count(DISTINCT s.Id) AS scored,
         count(DISTINCT s.Id) FILTER (WHERE s.score >= b.threshold) AS flagged_inclusive,
         count(DISTINCT s.Id) FILTER (WHERE s.score > b.threshold) AS flagged_exclusive
  FROM in_best b JOIN s USING (run_id) GROUP BY b.run_id, b.threshold
)
SELECT r.run_id, r.model, f.threshold AS t_incl, f.scored, f.flagged_inclusive, f.flagged_exclusive,
       f.flagged_inclusive - f.flagged_exclusive AS gap
FROM runs r JOIN f USING (run_id)"""
