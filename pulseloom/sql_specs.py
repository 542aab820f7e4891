"""Reference SQL queries that specify each job's expected output, in DuckDB's dialect.

Each package keeps its specs in its ``sql`` folder. They favor clarity over scalability, and the
tests compare every job with its spec. A first line of ``-- uses: a, b`` declares dependencies on
other specs, which can then be queried as tables.
"""

import re
from pathlib import Path

_SPEC_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_spec_names() -> list[str]:
    return sorted(_SPEC_FILES)


def load_sql_spec(name: str) -> str:
    """Load the SQL spec ``name``, inlining its dependencies as common table expressions."""
    sql = _SPEC_FILES[name].read_text(encoding="utf-8")
    uses_header = re.match(r"-- uses: (.+)\n", sql)
    if not uses_header:
        return sql
    ctes = ",\n".join(
        f"{dep} AS (\n{load_sql_spec(dep)})" for dep in uses_header[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql[uses_header.end() :]})\n"
