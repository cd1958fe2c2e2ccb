"""Data-quality checks over tables and models."""

from fleetline.quality.checks import (
    Check,
    CheckFailed,
    accepted_values,
    non_negative,
    not_empty,
    not_null,
    positive,
    run_checks,
    sql_check,
    unique,
)

__all__ = ["Check", "CheckFailed", "accepted_values", "non_negative", "not_empty", "not_null",
           "positive", "run_checks", "sql_check", "unique"]
