"""Small hand-built holdout inputs and a brute-force reference for the sweeps."""

from __future__ import annotations

import math

from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

PREDS = StructType(
    [
        StructField("run_id", StringType()),
        StructField("Id", LongType()),
        StructField("label", DoubleType()),
        StructField("probabilities", ArrayType(DoubleType())),
    ]
)


def preds(spark, rows):
    """rows: (run_id, Id, label, score); probabilities = [1 - score, score]."""
    data = [(r, i, lab, None if s is None else [1.0 - s if s == s else s, s]) for r, i, lab, s in rows]
    return spark.createDataFrame(data, PREDS)


def mcc(tp, fp, fn, tn):
    tp, fp, fn, tn = float(tp), float(fp), float(fn), float(tn)
    d = (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)
    return 0.0 if d == 0 else (tp * tn - fp * fn) / math.sqrt(d)


def counts_at(scores, labels, flag):
    tp = sum(1 for s, y in zip(scores, labels) if flag(s) and y == 1)
    fp = sum(1 for s, y in zip(scores, labels) if flag(s) and y == 0)
    fn = sum(1 for s, y in zip(scores, labels) if not flag(s) and y == 1)
    tn = sum(1 for s, y in zip(scores, labels) if not flag(s) and y == 0)
    return tp, fp, fn, tn


def best(cands, scores, labels, inclusive, highest):
    out = []
    for t in cands:
        c = counts_at(scores, labels, (lambda s, t=t: s >= t) if inclusive else (lambda s, t=t: s > t))
        out.append((mcc(*c), t, c))
    top = max(m for m, _, _ in out)
    near = [x for x in out if x[0] >= top - 1e-12]
    return max(near, key=lambda x: x[1]) if highest else min(near, key=lambda x: x[1])


def grid():
    return [0.1 + i * (0.4 / 499) for i in range(500)]


def auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def row_sweep(scores, labels):
    """The best cut position by (MCC, position) in order of score, passes before failures among equals.

    A cut after k rows passes the first k and flags the rest; both sides are counted afresh.
    """
    rows = sorted(zip(scores, labels))

    def quality(k):
        passed, flagged = [y for _, y in rows[:k]], [y for _, y in rows[k:]]
        return mcc(flagged.count(1), flagged.count(0), passed.count(1), passed.count(0))

    value, position = max((quality(k), k) for k in range(1, len(rows) + 1))
    return value, rows[position - 1][0], position
