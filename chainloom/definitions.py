"""Reference SQL definitions of job results, in the DuckDB dialect.

Each job whose result can be specified exactly has a `.sql` file of the same name next to its code.
The file defines the expected output without regard to scalability, and the tests compare the job
against it. A `-- uses: a, b` line makes other definitions available as CTEs. `{{a}}` inlines a
definition as a subquery, whose input names resolve in the scope where it is inlined.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def get_sql_definition(name: str) -> str:
    """Return the self-contained query for `name`, which reads views named after the inputs."""
    template = SQL_FILES[name].read_text(encoding="utf-8")
    query = re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_sql_definition(match[1])})", template
    )
    uses_match = re.search(r"^-- uses: (.+)$", query, re.MULTILINE)
    if not uses_match:
        return query
    ctes = ",\n".join(
        f"{dep} AS (\n{get_sql_definition(dep)})" for dep in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
