"""Reference SQL (DuckDB dialect) stating what several operators return.

Each ``sql/<name>.sql`` file computes one query over views named after the
input tables; ``${param}`` placeholders take the job parameters.  The test
suite runs them in DuckDB and compares with the Spark results.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str, **params) -> str:
    """Render one file; a placeholder naming another file embeds that query."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    values = {k: str(v) for k, v in params.items()}
    for other in available():
        if other != name and "${" + other + "}" in text:
            values[other] = reference_sql(other, **params)
    return Template(text).substitute(values)
