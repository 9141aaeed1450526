"""Batch jobs: read the input tables from a folder, run the operators, write results.

Every job takes the SparkSession and the folder holding ``<name>.parquet``
tables, and returns a DataFrame.  Jobs that write tables take an output path;
by default they write to a fresh folder under the session's checkpoint root.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    """The DuckDB SQL stored beside the jobs as ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()
