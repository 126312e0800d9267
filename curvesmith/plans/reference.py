"""Reference SQL (DuckDB dialect) stating what a job returns, used to check the Spark jobs.

Each ``sql/<job>.sql`` file computes the same rows as the job of that name over the quote
tables registered as views under their table names.
"""

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("curvesmith.plans").joinpath("sql")
    return {p.name[: -len(".sql")]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
