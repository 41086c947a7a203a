"""DuckDB reference queries over the input tables. The tests compare each job's output with its query's result.

`<job>.sql` defines a job's expected output, and `parts/` holds shared queries. A first-line directive such as
`-- uses: posting_history, dim_skills` includes those files and their transitive dependencies as CTEs. An entry
`job_sightings = stage_raw_jobs` at the start of that list overrides an input table with another file's result.
"""

from collections.abc import Sequence
from pathlib import Path

FOLDER = Path(__file__).parent

_USES_DIRECTIVE = "-- uses:"


def build_statement(name: str, folder: Path = FOLDER) -> str:
    """Build a self-contained SQL statement from the query `name` and its dependencies."""
    return _render_cte_query(
        _resolve_ctes(name, [folder, folder / "parts", FOLDER, FOLDER / "parts"])
    )


def build_all_statements(folder: Path = FOLDER) -> dict[str, str]:
    """Build the statement for every SQL file in `folder`, keyed by job name."""
    return {
        file.stem: build_statement(file.stem, folder)
        for file in sorted(folder.glob("*.sql"))
    }


def _resolve_ctes(name: str, folders: Sequence[Path]) -> dict[str, str]:
    """Return the CTEs for the query `name` in dependency order, ending with the query itself."""
    query = next(
        file for folder in folders if (file := folder / f"{name}.sql").exists()
    ).read_text("utf-8")
    header = query.splitlines()[0]
    dependencies = (
        header.removeprefix(_USES_DIRECTIVE).replace(" ", "")
        if header.startswith(_USES_DIRECTIVE)
        else ""
    )
    ctes = {}
    for entry in filter(None, dependencies.split(",")):
        overridden_table, _, dependency = entry.rpartition("=")
        ctes |= _resolve_ctes(dependency, folders)
        if overridden_table:
            ctes[overridden_table] = f"SELECT * FROM {dependency}\n"
    ctes[name] = query
    # Nest the CTEs when an input is overridden, so the override doesn't leak into downstream queries.
    return {name: _render_cte_query(ctes)} if "=" in dependencies else ctes


def _render_cte_query(ctes: dict[str, str]) -> str:
    definitions = ",\n".join(f"{name} AS (\n{query})" for name, query in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {list(ctes)[-1]}\n"
