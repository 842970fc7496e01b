"""Predefined jobs and reports, each a function that takes a SparkSession and a data directory.

See ``tillmark.queries.dataset`` for the directory layout. Queries that write tables do so in a new
directory under ``spark.checkpoint.dir`` and return the stored rows.

Where a query can be expressed in SQL, ``sql/<name>.sql`` holds its DuckDB equivalent, and the tests compare the two.
"""

from importlib.resources import files

_SQL_DIR = files(__name__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def load_equivalent_sql(name: str) -> str:
    """Load ``sql/<name>.sql`` as a single statement, inlining its ``-- uses:`` dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8").strip()
        for line in sql.splitlines():
            for dependency in (
                line.removeprefix(_USES_DIRECTIVE).split()
                if line.startswith(_USES_DIRECTIVE)
                else ()
            ):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
