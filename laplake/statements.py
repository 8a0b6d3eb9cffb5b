"""Reference SQL for the queries, written in the DuckDB dialect.

Each package has a ``sql`` folder with one file per result. The statements are written for clarity
rather than scale, and the tests compare Spark job output against them. A ``-- uses: a, b``
directive on the first line makes statements ``a`` and ``b`` available as CTEs.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_PATTERN = re.compile(r"-- uses: (.+)")


def load_sql(name: str, *extra_folders: Path) -> str:
    """Load statement ``name`` from the package or ``extra_folders``, inlining its dependencies."""
    matches = [
        path
        for root in (_PACKAGE, *extra_folders)
        for path in root.rglob(f"{name}.sql")
    ]
    if len(matches) != 1:
        raise LookupError(
            f"expected one statement called {name!r}, found {len(matches)}"
        )
    sql = matches[0].read_text(encoding="utf-8")
    uses_match = _USES_PATTERN.match(sql)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{dep} AS (\n{load_sql(dep, *extra_folders)})"
        for dep in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
