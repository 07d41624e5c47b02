"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<name>.sql`` file computes one job's result over tables
registered under their own names; ``{other}`` pulls in another file's
query as a subquery.  The tests run them with DuckDB and compare.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_REF = re.compile(r"\{([a-z_]+)\}")


def reference_sql(name: str) -> str:
    """The SQL for ``name`` with every ``{other}`` reference expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _REF.sub(lambda m: reference_sql(m.group(1)), body).strip()


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
