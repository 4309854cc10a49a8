"""Reference queries for each job, written in plain DuckDB SQL and not optimized for scale.

`<job>.sql` independently defines a job's expected result with its default arguments, and the
tests compare the job's output against it. In these files, `$name` expands to the contents of
`shared/<name>.sql` or of another job's file.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\$([a-z_]+)")


def expected_sql(job_name: str) -> str | None:
    """Return a job's reference query, or None if the job has no exact result.

    The query reads views named after the input tables.
    """
    sql_file = files(__name__) / f"{job_name}.sql"
    return _expand_includes(sql_file.read_text()) if sql_file.is_file() else None


def _expand_includes(sql: str) -> str:
    def resolve_include(match: re.Match) -> str:
        shared_file = files(__name__) / "shared" / f"{match[1]}.sql"
        return (
            _expand_includes(shared_file.read_text())
            if shared_file.is_file()
            else expected_sql(match[1])
        )

    return _INCLUDE_PATTERN.sub(resolve_include, sql).strip()
