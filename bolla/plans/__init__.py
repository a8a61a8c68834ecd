"""Jobs over a store folder: each function takes (spark, folder) and returns a DataFrame."""

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the jobs that ship a reference SQL statement (DuckDB dialect)."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def reference_sql(name: str) -> str:
    """Reference SQL of one job, over views named after the stored tables.

    It states the job's result independently of the Spark plan and is used
    to test it.
    """
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
