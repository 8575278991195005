"""Expected-result SQL for the jobs, written for DuckDB over the same Parquet tables.

Each file in ``sql/`` states in plain SQL what one job returns, with the
job's default parameters. The test suite runs both and compares them; the
files are not used by the jobs themselves.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Tables the expected-result SQL reads, registered as views under these names.
TABLES = ("readings", "labelled_readings", "engines", "input_vectors", "csv_lines",
          "limits", "weight_sets")


def names() -> list[str]:
    """Jobs that have expected-result SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    """The expected-result SQL of job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()
