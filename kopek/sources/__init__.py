"""Readers: Parquet tables, numbered text lines, contract CSV, whole files, JDBC, stored SQL."""

from kopek.sources.delimited import parse_contract_lines, read_contract_files
from kopek.sources.files import read_whole_files, select_files
from kopek.sources.sql_files import load_sql, run_sql_file
from kopek.sources.tables import read_table

__all__ = [
    "parse_contract_lines",
    "read_contract_files",
    "read_whole_files",
    "select_files",
    "load_sql",
    "run_sql_file",
    "read_table",
]
