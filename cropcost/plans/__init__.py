"""Jobs: each takes (spark, data_dir) and returns the result DataFrame.

Jobs that publish tables also take an output folder; by default it is a
folder below the session's output root (see ``cropcost.config``).
Reference SQL for the jobs whose result SQL can state lives in ``sql/``,
one file per job, written for DuckDB over the same tables.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL that states what job ``name`` returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
