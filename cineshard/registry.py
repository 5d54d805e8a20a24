"""Registry of all queries and jobs by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cineshard.jobs import (
    audit,
    corrections,
    deploy,
    ingest,
    report,
    stages,
    ticket_lines,
)
from cineshard.models import genres as genre_model
from cineshard.models import locations, recommender, segments
from cineshard.plans import estimates, legacy, networks, quality, records, sales, search
from cineshard.plans.design import demand, optimizer, routing, storage, supply
from cineshard.plans.insights import cities, genres, languages, people, summary, years
from cineshard.streaming import catalogue as catalogue_streams
from cineshard.streaming import requests as request_streams
from cineshard.streaming import sales as sales_streams

Query = Callable[..., DataFrame]

_MODULES = (
    *(stages, ingest, ticket_lines, records, quality, legacy),
    *(report, summary, cities, years, genres, people, languages),
    *(sales, search, networks, estimates),
    *(demand, routing, supply, optimizer, storage, deploy, audit, corrections),
    *(request_streams, sales_streams, catalogue_streams),
    *(locations, recommender, segments, genre_model),
)


def all_queries() -> dict[str, Query]:
    """Discover the public ``(spark, data, ...) -> DataFrame`` functions in the query modules."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if _is_query(member) and member.__module__ == module.__name__
    }


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data"]
    return has_query_params and signature.return_annotation is DataFrame
