"""Reading tables and CSV files, the run store, and CSV exports."""
from faultsift.sources.runs import (
    newest_run,
    newest_run_id,
    only_run,
    read_runs,
    run_name,
    write_runs,
)
from faultsift.sources.tables import csv_scan, read_table

__all__ = [
    "csv_scan",
    "newest_run",
    "newest_run_id",
    "only_run",
    "read_runs",
    "read_table",
    "run_name",
    "write_runs",
]
