"""Reference SQL for the jobs whose result can be stated in plain SQL.

Each ``sql/<job>.sql`` file states, over the game tables registered as views
under their own names, what the job of that name returns.  The statements use
only portable SQL (window functions, ``FILTER``, ``IS NOT DISTINCT FROM``), so
any SQL engine can recompute a job's result as an independent check.
"""

from __future__ import annotations

import pathlib
import re

SQL_DIR = pathlib.Path(__file__).resolve().parent / "sql"
# ``/*include:other_job*/`` stands for the reference SQL of another job, as a subquery.
_INCLUDE = re.compile(r"/\*include:(\w+)\*/")


def reference_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of one job, with included jobs expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: f"(\n{reference_sql(m.group(1))}\n)", text)
