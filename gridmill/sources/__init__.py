"""Readers and writers: parquet tables, delimited text, JSON, LIBSVM, JDBC, Kafka."""

from gridmill.sources.files import (
    from_values,
    literal_table,
    read_csv_dialect,
    read_csv_drop_malformed,
    read_csv_header,
    read_csv_inferred,
    read_csv_multiline,
    read_csv_schema,
    read_json_lines,
    read_json_multiline,
    read_libsvm,
    read_text,
)
from gridmill.sources.tables import read_table
