"""faultsift: rare-failure prediction on wide, sparse production-line tables, on Spark.

The package turns per-unit measurement and station-clock tables into model input
(joins, deduplication, sentinel fill, principal components), fits tree ensembles,
and evaluates saved model runs: ROC AUC, Matthews correlation (MCC) curves and the
decision thresholds tuned on them. Every step is a DataFrame or MLlib operation, so
the work is partitioned and shuffled by Spark rather than gathered on one machine.

Layout:
    sources    reading the tables, the run store, CSV exports
    functions  column expressions (failure score, MCC, seeded split, threshold grid)
    operators  DataFrame operators (holdout validation, running sums, metrics,
               thresholds, feature building, principal components, models)
    plans      named jobs and reports that read a folder of tables
    streaming  incremental run quality over arriving score rows
"""

__all__ = ["SENTINEL", "EXCLUDED_CLOCK"]

# The value every missing measurement or clock cell becomes before reduction and
# tree fitting; large enough to sort after every real value.
SENTINEL = 9999999.0

# Clock column that type inference reads as an always-empty string; always excluded.
EXCLUDED_CLOCK = "L3_S46_D4135"
