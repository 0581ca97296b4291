"""DuckDB SQL that states what each report returns, one ``<report>.sql`` file per report.

The SQL reads the raw tables by their names and is used by the tests as an independent
statement of each report's definition. ``{{other_report}}`` in a file stands for that report's SQL.
"""

from __future__ import annotations

import re
from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Report name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    def full(sql: str) -> str:
        return re.sub(r"\{\{(\w+)\}\}", lambda m: f"(\n{full(out[m[1]])}\n)", sql)

    return {name: full(out[name]) for name in sorted(out)}
