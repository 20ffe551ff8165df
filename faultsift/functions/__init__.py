"""Column expressions shared by operators and jobs. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from faultsift.functions.scores import (
    GRID_HI,
    GRID_LO,
    GRID_POINTS,
    MCC_TOLERANCE,
    failure_score,
    grid_value,
    in_holdout,
    mcc,
    model_class,
    split_hash,
    with_grid_cell,
)

__all__ = [
    "GRID_HI",
    "GRID_LO",
    "GRID_POINTS",
    "MCC_TOLERANCE",
    "failure_score",
    "grid_value",
    "in_holdout",
    "mcc",
    "model_class",
    "split_hash",
    "with_grid_cell",
]
