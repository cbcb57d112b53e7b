"""Reference implementations of the jobs in plain DuckDB SQL.

Each statement is named after its job and lives in the ``sql`` directory next to it. It reads the input
tables as views and includes shared definitions through ``$name`` placeholders. The statements favour
clarity over performance, and the tests check the Spark jobs against their results.
"""

from pathlib import Path
from string import Template

_PACKAGE = Path(__file__).parent


def sql_statements() -> dict[str, str]:
    """Return the rendered SQL for each job that has a reference statement, keyed by job name."""
    shared_sql = {
        path.stem: path.read_text().strip()
        for path in _PACKAGE.glob("plans/sql/shared/*.sql")
    }
    paths = sorted(
        [*_PACKAGE.glob("plans/sql/*.sql"), *_PACKAGE.glob("streaming/sql/*.sql")]
    )
    return {
        path.stem: Template(path.read_text()).substitute(shared_sql) for path in paths
    }
