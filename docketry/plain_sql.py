"""Independent DuckDB SQL reference implementations of each query, used by tests to verify the Spark results.

Statements are stored in ``sql`` directories next to the code, one file per result. A ``{name}`` placeholder
expands to one of the ``PATTERNS`` or to another file's statement as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SPACE = r"[\t-\r\x{85}\pZ]"
PATTERNS = {
    "space": _SPACE,
    "outer_space": f"^{_SPACE}+|{_SPACE}+$",
    "number": rf"^{_SPACE}*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?){_SPACE}*$",
}


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load a SQL statement and expand its placeholders. It expects views named after the input tables."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: PATTERNS.get(match[1]) or f"(\n{load_statement(match[1])})",
        template,
    )
