"""DuckDB reference queries that compute exact results from the input tables.

They are written for clarity rather than speed. They let anyone verify a metric without Spark,
and the tests compare every plan against them.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load(*extra_dirs: Path) -> dict[str, str]:
    """Load SQL statements by name, expanding each ``{name}`` placeholder into a subquery."""
    sql_dirs = (
        _PACKAGE_DIR / "plans" / "sql",
        _PACKAGE_DIR / "streaming" / "sql",
        *extra_dirs,
    )
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for path in sorted(sql_dir.glob("*.sql"))
    }

    def render(name: str) -> str:
        return re.sub(
            r"\{([a-z_]+)\}", lambda match: f"(\n{render(match[1])})", templates[name]
        )

    return {name: render(name) for name in templates}
