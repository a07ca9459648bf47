"""Reading inputs, parsing pages, fetching responses and publishing results."""

from demandscore.sources.catalog import merge_into_table, overwrite_table, table_exists
from demandscore.sources.fetch import fetch_by_key, http_fetcher
from demandscore.sources.files import read_single_csv, write_single_csv
from demandscore.sources.html_tables import first_table, parse_first_tables
from demandscore.sources.tables import SchemaMismatch, read_csv, read_input, read_parquet

__all__ = [
    "SchemaMismatch",
    "fetch_by_key",
    "first_table",
    "http_fetcher",
    "merge_into_table",
    "overwrite_table",
    "parse_first_tables",
    "read_csv",
    "read_input",
    "read_parquet",
    "read_single_csv",
    "table_exists",
    "write_single_csv",
]
