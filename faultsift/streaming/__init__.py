"""Incremental evaluation of holdout score rows as they arrive."""
