"""Table schemas before (``RAW``) and after (``CLEAN``) cleaning."""

from collections.abc import Mapping

Schema = Mapping[str, str]

LIST = "array<string>"

_USERS = {"user_id": "bigint", "user_location": "string"}
_TICKETS = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "number_of_tickets": "int",
    "city": "string",
    "cinema_id": "bigint",
}
_CREDITS = {"id": "bigint", "cast_list": "string", "crew_list": "string"}
_MOVIES = {
    "movie_id": "bigint",
    "genres": "string",
    "overview": "string",
    "production_companies": "string",
    "production_countries": "string",
    "release_date": "string",
    "revenue": "string",
    "spoken_languages": "string",
    "tagline": "string",
    "title": "string",
    "cities": "string",
}

RAW: Mapping[str, Schema] = {
    "users": _USERS,
    "tickets": _TICKETS,
    "credits": _CREDITS,
    "credits_1": _CREDITS,
    "credits_2": _CREDITS,
    "queries": {
        "user_id": "bigint",
        "genres": "string",
        "lang": "string",
        "actors": "string",
        "director": "string",
        "cities": "string",
        "country": "string",
        "from_realese_date": "string",
        "production_company": "string",
    },
    "movies": _MOVIES,
    "ticket_feed": {
        "message_id": "bigint",
        "sold_at": "timestamp_ntz",
        "csv_line": "string",
    },
    "movie_updates": {
        "update_id": "bigint",
        "changed_at": "timestamp_ntz",
        "is_delete": "boolean",
        **_MOVIES,
    },
    "site_rules": {
        "site": "string",
        "home_location": "string",
        "min_year": "int",
        "cities": LIST,
        "keeps_actors": "boolean",
        "keeps_director": "boolean",
        "director_table": "boolean",
    },
}

CLEAN: Mapping[str, Schema] = {
    "users": _USERS,
    "tickets": _TICKETS,
    "credits": {"id": "bigint", "actors": LIST, "directors": LIST},
    "queries": {
        "user_id": "bigint",
        "genres": LIST,
        "lang": LIST,
        "actors": LIST,
        "director": LIST,
        "cities": LIST,
        "country": LIST,
        "from_year": "int",
        "production_company": LIST,
    },
    "movies": {
        "movie_id": "bigint",
        "genres": LIST,
        "overview": "string",
        "production_companies": LIST,
        "production_countries": LIST,
        "release_year": "int",
        "revenue": "bigint",
        "spoken_languages": LIST,
        "tagline": "string",
        "title": "string",
        "cities": LIST,
    },
}

# Credits arrive in two batches; the credits table is their UNION ALL.
CREDIT_DELIVERIES = ("credits_1", "credits_2")


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def id_column(table: str) -> str:
    """Return the name of a clean table's entity id column. Its values are not unique."""
    return next(iter(CLEAN[table]))


def list_columns(table: str) -> list[str]:
    """Return the names of a clean table's array columns."""
    return [name for name, data_type in CLEAN[table].items() if data_type == LIST]
