"""Sources and sinks: declared-schema tables, CSV files and CSV line tables."""

from playtrace.sources.csv import (
    infer_line_types,
    parse_lines,
    read_csv_dialogue,
    read_csv_inferred,
    read_csv_strings,
    read_csv_typed,
)
from playtrace.sources.tables import (
    SchemaMismatch,
    Source,
    check_schema,
    load_dataset,
    read_source,
    table_counts,
)

__all__ = [
    "SchemaMismatch",
    "Source",
    "check_schema",
    "infer_line_types",
    "load_dataset",
    "parse_lines",
    "read_csv_dialogue",
    "read_csv_inferred",
    "read_csv_strings",
    "read_csv_typed",
    "read_source",
    "table_counts",
]
