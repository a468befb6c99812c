"""DuckDB SQL that states what some jobs return, over the tables registered
as views under their own names. Tests compare the Spark jobs with it.

Each statement lives in ``sql/<job name>.sql`` beside the job modules.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    if not os.path.isdir(_SQL_DIR):
        return out
    for name in sorted(os.listdir(_SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(_SQL_DIR, name)) as f:
                out[name[:-4]] = f.read()
    return out
