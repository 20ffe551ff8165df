"""Reference SQL for feature-building queries, for DuckDB over the same tables
registered as views under their table names. The test suite compares each with
the matching function in ``faultsift.plans.build``."""

from __future__ import annotations

SIDE_KEY_REPEATS = """
WITH h AS (SELECT *, count(*) AS c FROM happy_features GROUP BY ALL),
     m AS (SELECT *, count(*) AS c FROM magic_features GROUP BY ALL)
SELECT 'happy_features' AS table_name, Id, sum(c) AS copies, count(*) AS distinct_rows
FROM h GROUP BY Id HAVING sum(c) > 1
UNION ALL
SELECT 'magic_features' AS table_name, Id, sum(c) AS copies, count(*) AS distinct_rows
FROM m GROUP BY Id HAVING sum(c) > 1"""

SIDE_TABLES_COMBINED = """
SELECT m.Id, m.start_time, m.id_diff_prev, m.id_diff_next, m.same_start_count,
       h.n_stations, h.line_mask, h.mean_step, h.max_gap
FROM magic_features m JOIN happy_features h USING (Id)"""

HOLDOUT_SPLIT = """
SELECT Id, Response, substr(md5('451:' || CAST(Id AS VARCHAR)), 1, 8) >= 'cccccccc' AS in_holdout
FROM train_numeric"""

FEATURE_DEDUP = """
SELECT Id, Response, copies FROM (
  SELECT COLUMNS(* EXCLUDE (Id, Response)), min(Id) AS Id, arg_min(Response, Id) AS Response, count(*) AS copies
  FROM train_numeric GROUP BY ALL)"""

DEDUP_LABEL_CONFLICTS = """
SELECT first_id, first_label, rows, positives FROM (
  SELECT COLUMNS(* EXCLUDE (Id, Response)), min(Id) AS first_id, arg_min(Response, Id) AS first_label,
         count(*) AS rows, count(*) FILTER (WHERE Response = 1) AS positives
  FROM train_numeric GROUP BY ALL)
WHERE positives > 0 AND positives < rows"""

JOIN_LOSS_REPORT = """
WITH tr0 AS (SELECT Id FROM train_numeric),
     tr1 AS (SELECT Id FROM tr0 JOIN happy_features USING (Id)),
     tr2 AS (SELECT Id FROM tr1 JOIN magic_features USING (Id)),
     tr3 AS (SELECT Id FROM tr2 JOIN train_date USING (Id)),
     te0 AS (SELECT Id FROM test_numeric),
     te1 AS (SELECT Id FROM te0 JOIN happy_features USING (Id)),
     te2 AS (SELECT Id FROM te1 JOIN magic_features USING (Id)),
     te3 AS (SELECT Id FROM te2 JOIN test_date USING (Id))
SELECT 'train' AS set, 0 AS step, 'base' AS step_name, (SELECT count(*) FROM tr0) AS rows_after,
       (SELECT count(DISTINCT Id) FROM tr0) AS ids_after, 0 AS ids_lost
UNION ALL SELECT 'train', 1, 'happy', (SELECT count(*) FROM tr1), (SELECT count(DISTINCT Id) FROM tr1),
       (SELECT count(*) FROM (SELECT Id FROM tr0 EXCEPT SELECT Id FROM tr1))
UNION ALL SELECT 'train', 2, 'magic', (SELECT count(*) FROM tr2), (SELECT count(DISTINCT Id) FROM tr2),
       (SELECT count(*) FROM (SELECT Id FROM tr1 EXCEPT SELECT Id FROM tr2))
UNION ALL SELECT 'train', 3, 'dates', (SELECT count(*) FROM tr3), (SELECT count(DISTINCT Id) FROM tr3),
       (SELECT count(*) FROM (SELECT Id FROM tr2 EXCEPT SELECT Id FROM tr3))
UNION ALL SELECT 'test', 0, 'base', (SELECT count(*) FROM te0), (SELECT count(DISTINCT Id) FROM te0), 0
UNION ALL SELECT 'test', 1, 'happy', (SELECT count(*) FROM te1), (SELECT count(DISTINCT Id) FROM te1),
       (SELECT count(*) FROM (SELECT Id FROM te0 EXCEPT SELECT Id FROM te1))
UNION ALL SELECT 'test', 2, 'magic', (SELECT count(*) FROM te2), (SELECT count(DISTINCT Id) FROM te2),
       (SELECT count(*) FROM (SELECT Id FROM te1 EXCEPT SELECT Id FROM te2))
UNION ALL SELECT 'test', 3, 'dates', (SELECT count(*) FROM te3), (SELECT count(DISTINCT Id) FROM te3),
       (SELECT count(*) FROM (SELECT Id FROM te2 EXCEPT SELECT Id FROM te3))"""

# Clock columns: every L... column but the always-empty one.
_CLOCKS = "COLUMNS(lambda c: c LIKE 'L%' AND c <> 'L3_S46_D4135')"
# Null and NaN elements of a list become the sentinel.
_FILL = "lambda x: coalesce(nullif(CAST(x AS DOUBLE), 'nan'::DOUBLE), 9999999.0)"
# Side features in model order: happy, then magic.
_SIDES = ("CAST(h.n_stations AS DOUBLE), h.line_mask, h.mean_step, h.max_gap, "
          "m.start_time, m.id_diff_prev, m.id_diff_next, m.same_start_count")

SENTINEL_FILL = f"""
SELECT Id, coalesce(nullif({_CLOCKS}, 'nan'::DOUBLE), 9999999.0), L3_S46_D4135 FROM train_date"""

DATE_FEATURE_VECTORS = f"""
SELECT 'train' AS set, Id, list_transform(list_value(*{_CLOCKS}), {_FILL}) AS dates FROM train_date
UNION ALL
SELECT 'test' AS set, Id, list_transform(list_value(*{_CLOCKS}), {_FILL}) AS dates FROM test_date"""

NUMERIC_FEATURE_VECTORS = f"""
WITH t AS (SELECT Id, Response, list_value(*COLUMNS(lambda c: c NOT IN ('Id', 'Response'))) AS f FROM train_numeric)
SELECT t.Id, CAST(t.Response AS DOUBLE) AS label,
       list_transform(list_concat(t.f, [{_SIDES}]), {_FILL}) AS features
FROM t JOIN happy_features h USING (Id) JOIN magic_features m USING (Id)"""

TRAINING_ROWS_BUILD = f"""
WITH t AS (SELECT Id, Response, list_value(*COLUMNS(lambda c: c NOT IN ('Id', 'Response'))) AS f0 FROM train_numeric),
     d AS (SELECT Id, list_value(*{_CLOCKS}) AS d FROM train_date),
     j AS (SELECT t.Id, t.Response, list_concat(t.f0, [{_SIDES}]) AS f, d.d
           FROM t JOIN happy_features h USING (Id) JOIN magic_features m USING (Id) JOIN d USING (Id)),
     g AS (SELECT f, d, min(Id) AS Id, arg_min(Response, Id) AS Response FROM j GROUP BY f, d)
SELECT Id, CAST(Response AS DOUBLE) AS label, list_transform(f, {_FILL}) AS features, list_transform(d, {_FILL}) AS dates
FROM g"""

SCORING_ROWS_BUILD = f"""
WITH t AS (SELECT Id, list_value(*COLUMNS(lambda c: c <> 'Id')) AS f0 FROM test_numeric),
     d AS (SELECT Id, list_value(*{_CLOCKS}) AS d FROM test_date),
     j AS (SELECT DISTINCT t.Id, list_concat(t.f0, [{_SIDES}]) AS f, d.d
           FROM t JOIN happy_features h USING (Id) JOIN magic_features m USING (Id) JOIN d USING (Id))
SELECT Id, list_transform(f, {_FILL}) AS features, list_transform(d, {_FILL}) AS dates FROM j"""

DEDUP_ROW_COUNTS = """
WITH j AS (SELECT * FROM train_numeric JOIN magic_features USING (Id) JOIN happy_features USING (Id)
           JOIN train_date USING (Id))
SELECT (SELECT count(*) FROM j) AS rows_before,
       (SELECT count(*) FROM (SELECT DISTINCT COLUMNS(* EXCLUDE (Id, Response, L3_S46_D4135)) FROM j)) AS rows_after"""

_PICKED = """
SELECT table_name, CAST(row_number() OVER (PARTITION BY table_name ORDER BY column_index) AS INTEGER) AS position,
       column_name
FROM duckdb_columns()
WHERE table_name IN ('train_numeric', 'train_date', 'happy_features', 'magic_features') AND """

FEATURE_COLUMN_LIST = _PICKED + "column_name NOT IN ('Id', 'Response', 'L3_S46_D4135')"

FEATURE_COLUMNS_BY_SUBSTRING = _PICKED + (
    "NOT (contains(column_name, 'Id') OR contains(column_name, 'Response') OR contains(column_name, 'L3_S46_D4135'))"
)

_TYPED = """
c AS (
  SELECT table_name, column_name, column_index AS pos,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS t
  FROM duckdb_columns())"""


def _pair(name: str, train: str, test: str) -> str:
    return f"""
SELECT '{name}' AS pair, column_name, x.t AS train_type, y.t AS test_type, CAST(x.pos AS INTEGER) AS train_position,
       CAST(y.pos AS INTEGER) AS test_position, coalesce(x.t = y.t, false) AS same
FROM (SELECT * FROM c WHERE table_name = '{train}') x
FULL OUTER JOIN (SELECT * FROM c WHERE table_name = '{test}') y USING (column_name)"""


TRAIN_TEST_SCHEMA_ALIGNMENT = (
    f"WITH {_TYPED}" + _pair("numeric", "train_numeric", "test_numeric") + "\nUNION ALL" + _pair("date", "train_date", "test_date")
)
