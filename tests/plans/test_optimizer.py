from itertools import combinations, product

import numpy as np
import pytest

from cineshard import Site, Tables
from cineshard.domain import CITIES
from cineshard.fragments.placement import build_fragment_rows
from cineshard.plans.design.optimizer import (
    DIRECTOR_ROW_BYTES,
    ROW_BYTES,
    optimize_fragment_design,
)
from cineshard.plans.design.routing import route_requests
from cineshard.plans.design.storage import redeployment_moves
from cineshard.sources.tables import read_sites
from tests.support import sql, write_tables


@pytest.fixture(scope="module")
def design(spark, sample_dir):
    design_df = optimize_fragment_design(spark, sample_dir)
    return spark.createDataFrame(design_df.collect(), design_df.schema)


def text_bytes(*lists):
    return sum(len(str(items).encode()) for items in lists)


def brute_force_min_cost(movies, requests, average_load):
    """Return one site's minimum cost by evaluating every design on the unaggregated rows."""
    years = np.array([movie[0] for movie in movies])
    base_bytes = np.array([ROW_BYTES + text_bytes(*movie[3:]) for movie in movies])
    actor_bytes, director_bytes = (
        np.array([text_bytes(movie[i]) for movie in movies]) for i in (1, 2)
    )
    from_years = np.array([request[0] or -1 for request in requests])
    needs_actors, needs_director = (
        np.array([bool(r[i]) for r in requests]) for i in (1, 2)
    )
    costs = []
    for cities in (
        set(subset) for size in range(6) for subset in combinations(CITIES, size)
    ):
        in_cities = np.array([bool(cities & set(movie[3])) for movie in movies])
        is_covered = np.array(
            [bool(request[3]) and cities >= set(request[3]) for request in requests]
        )
        for min_year, keeps_actors, keeps_director, has_director_table in product(
            {*from_years[from_years > 0], 9999}, *[(False, True)] * 3
        ):
            size = in_cities * (
                base_bytes
                + keeps_actors * actor_bytes
                + keeps_director * director_bytes
            )
            size = size + has_director_table * (DIRECTOR_ROW_BYTES + director_bytes)
            is_local = (
                is_covered & (from_years >= min_year) & (needs_actors <= keeps_actors)
            )
            is_local &= needs_director <= (keeps_director or has_director_table)
            storage_cost = (
                size[years >= min_year].sum()
                / (base_bytes + actor_bytes + director_bytes).sum()
            )
            costs.append(storage_cost + 2 * (~is_local).sum() / average_load)
    return min(costs)


def test_design_cost_matches_brute_force_minimum(design, sample_dir):
    movies = sql(
        sample_dir,
        """SELECT release_year, actors, directors, cities, genres, production_companies,
                  production_countries, spoken_languages FROM base_rows""",
    )
    requests = sql(
        sample_dir,
        "SELECT from_year, actors, director, cities, site FROM site_requests",
    )
    for site in design.collect():
        site_requests = [request for request in requests if request[-1] == site.site]
        assert site.cost == pytest.approx(
            brute_force_min_cost(movies, site_requests, len(requests) / 5)
        )
        assert site.cost <= site.current_cost


def test_deployed_design_matches_predicted_metrics(spark, design, sample_dir):
    tables = Tables(spark, sample_dir, design=read_sites(design))
    remote_df = (
        route_requests(spark, tables).filter("NOT served_locally").groupBy("site").sum()
    )
    fragment_counts = (
        build_fragment_rows(tables).groupBy("site", "fragment").count().collect()
    )
    predicted = design.collect()
    assert dict(remote_df.collect()) == {
        site.site: site.remote_requests for site in predicted
    }
    assert {
        (site, fragment): row_count for site, fragment, row_count in fragment_counts
    } == {
        (site.site, fragment): row_count
        for site, fragment in product(predicted, (1, 2, 3))
        if (row_count := site[f"fragment_{fragment}_rows"])
    }


def test_sites_without_requests_store_nothing(spark, empty_dir):
    sites = optimize_fragment_design(spark, empty_dir).collect()
    assert len(sites) == len(Tables(spark, empty_dir).sites)
    assert all(site.cities == [] and site.cost == 0 for site in sites)


def test_optimizer_handles_twenty_candidate_cities(spark, tmp_path):
    cities = [f"City {index:02}" for index in range(20)]
    requested = [cities[0:3], cities[7:9], cities[19:]] * 30 + [cities[10:16]]
    data_dir = write_tables(
        tmp_path,
        users=[(1, "Home")],
        movies=[
            {"movie_id": n, "release_date": "2001-01-01", "cities": str([city])}
            for n, city in enumerate(cities)
        ],
        credits=[(n, "[]", "[]") for n in range(20)],
        queries=[
            {"user_id": 1, "cities": str(subset), "from_realese_date": "[2000]"}
            for subset in requested
        ],
    )
    tables = Tables(spark, data_dir, design=[Site("Only", "Home", 1990, tuple(cities))])
    best_design = optimize_fragment_design(spark, tables).first()
    assert (best_design.cities, best_design.remote_requests) == (
        sum(requested[:3], []),
        1,
    )
    assert redeployment_moves(spark, tables).count() > 0
