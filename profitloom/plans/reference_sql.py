"""DuckDB SQL that states independently what some jobs return.

Each job with reference SQL keeps it in a ``.sql`` file named after the job in
the ``sql`` folder beside this module; the SQL reads the stored tables as views
under their own names.  A file may embed another as a subquery with
``{{name}}``; files whose name starts with '_' are shared parts only.  Tests
compare the Spark jobs with it.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _expand(name: str, seen: tuple[str, ...] = (), folder: Path = SQL_DIR) -> str:
    if name in seen:
        raise ValueError(f"circular SQL include: {' -> '.join(seen + (name,))}")
    text = (folder / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: _expand(m.group(1), seen + (name,)), text)


def reference_sql() -> dict[str, str]:
    """Job name -> standalone DuckDB SQL."""
    return {p.stem: _expand(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}


def content_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL of the job's rows without its generated ids (for
    jobs whose new ids are unique but not fixed); compared as multisets."""
    folder = SQL_DIR / "content"
    return {
        p.stem: _INCLUDE.sub(lambda m: _expand(m.group(1)), p.read_text()) for p in sorted(folder.glob("*.sql"))
    }
