"""Reference implementations of the queries in plain DuckDB SQL over the raw tables.

Each query's reference SQL is in ``sql/NAME.sql`` next to its module. It favours clarity over
performance and produces the expected results for the tests. All statements can use the parsed
tables defined in ``sources/parsed_tables.sql``.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent

# Jobs that produce the same result as another query and share its reference SQL.
_JOB_TO_QUERY = {
    "insights_report": "location_summary",
    "stream_clean_queries": "load_queries",
    "stream_movie_updates": "upsert_movie_updates",
}


def _find_sql_files() -> dict[str, Path]:
    files = {path.stem: path for path in sorted(_PACKAGE.glob("**/sql/*.sql"))}
    return files | {job: files[query] for job, query in _JOB_TO_QUERY.items()}


def list_queries_with_sql() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return list(_find_sql_files())


def with_parsed_tables(statement: str) -> str:
    """Prepend the parsed table definitions. The raw tables must be registered as views by name."""
    parsed_tables = (_PACKAGE / "sources" / "parsed_tables.sql").read_text(
        encoding="utf-8"
    )
    return f"{parsed_tables}SELECT * FROM (\n{statement})"


def get_expected_sql(name: str) -> str:
    """Return the complete reference SQL for a query."""
    return with_parsed_tables(_find_sql_files()[name].read_text(encoding="utf-8"))
