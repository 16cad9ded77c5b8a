"""SQL statements kept beside the operators, used to cross-check them on DuckDB.

Each ``.sql`` file states what one query returns in plain SQL over the input tables
(registered as views under their names). Parameters are written ``${name}``.
"""

from __future__ import annotations

import string
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_text(relative: str, **params: object) -> str:
    """The SQL file ``relative`` (to the package) with its parameters filled in."""
    text = (_ROOT / relative).read_text()
    return string.Template(text).safe_substitute({k: str(v) for k, v in params.items()})
