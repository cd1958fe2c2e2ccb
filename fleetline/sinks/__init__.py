"""Table writers and incremental loads."""

from fleetline.sinks.incremental import merge_insert_only, replace_date_interval, replace_time_interval
from fleetline.sinks.tables import (
    append_table,
    ensure_table,
    materialize,
    observed,
    replace_table,
    table_exists,
    write_if_absent,
    write_jdbc_replace,
    write_partitioned_sorted,
    write_repartitioned,
)

__all__ = [
    "merge_insert_only", "replace_date_interval", "replace_time_interval", "append_table",
    "ensure_table", "materialize", "observed", "replace_table", "table_exists", "write_if_absent",
    "write_jdbc_replace", "write_partitioned_sorted", "write_repartitioned",
]
