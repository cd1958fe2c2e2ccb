"""Readers: trip tables, monthly files, CSV and seeds, paged JSON APIs."""

from fleetline.sources.files import (
    external_csv,
    external_parquet,
    load_csv_files,
    load_seed,
    month_file_names,
    scan_csv,
    scan_month_files,
    scan_months,
)
from fleetline.sources.tables import TripSources, monthly_file, read_table

__all__ = [
    "external_csv", "external_parquet", "load_csv_files", "load_seed", "month_file_names", "scan_csv",
    "scan_month_files", "scan_months", "TripSources", "monthly_file", "read_table",
]
