"""Reference DuckDB queries for verifying job results on small datasets.

Each query lives in the ``sql`` directory next to its job and reads the input tables by name. A
``{{name}}`` placeholder expands to the contents of ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_equivalent_sql(name: str) -> bool:
    """Return whether the job has a reference query; estimates and models have no SQL equivalent."""
    return name in _SQL_FILES


def get_equivalent_sql(name: str) -> str:
    """Return the reference query for job ``name``, with all placeholders expanded."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: get_equivalent_sql(match[1]), template
    )
