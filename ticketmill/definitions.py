"""Load the reference SQL implementation of each query.

``<query>.sql`` is stored next to the query's code. It targets DuckDB and favours readability over
scalability; the tests compare the Spark job against it. ``${name}`` references another such file.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_definition(name: str) -> str:
    """Load and expand ``<name>.sql``, to run against views named after the tracker's tables."""
    for path in Path(__file__).parent.glob(f"*/{name}.sql"):
        return expand_references(path.read_text(encoding="utf-8"))
    raise LookupError(f"{name} has no definition in SQL")


def expand_references(sql: str) -> str:
    """Replace each ``${name}`` in ``sql`` with the referenced definition as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_definition(match[1])})", sql)
