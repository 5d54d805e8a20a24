"""Cinema chain locations, site configuration and placeholders for missing values."""

from dataclasses import dataclass

# Cities with cinemas, and user home locations. Kibuts Gesher has no cinema.
CITIES = ("Tiberias", "Haifa", "Tel Aviv", "Jerusalem", "Eilat")
LOCATIONS = ("Kibuts Gesher", "Haifa", "Tel Aviv", "Jerusalem", "Eilat")
NEAREST_CINEMA_CITY = {"Kibuts Gesher": "Tiberias"}

# Language used to partition each site's catalogue.
ENGLISH = "English"

# Crew job title that identifies a director.
DIRECTOR_JOB = "Director"

# Placeholders for a missing list, text value or release date in the clean tables.
MISSING_ITEM = "-"
MISSING_TEXT = "Empty"
UNDATED_YEAR = 2030

# Report label for requests that leave a field unspecified.
NO_PREFERENCE = "None"


@dataclass(frozen=True)
class Site:
    """Configuration for a site and the subset of the catalogue it stores.

    The site serves users in ``home_location`` and stores movies released in or after
    ``min_year`` that are shown in any of ``cities``. The ``keeps_`` flags control whether the
    actors and director columns are included; ``director_table`` adds a separate director table.
    """

    name: str
    home_location: str
    min_year: int
    cities: tuple[str, ...]
    keeps_actors: bool = True
    keeps_director: bool = False
    director_table: bool = False


# Default site configuration, used when the data folder has no site_rules table.
DEFAULT_SITES = (
    Site(
        "Haifa", "Haifa", 2010, ("Haifa", "Tel Aviv", "Tiberias"), keeps_director=True
    ),
    Site("Tiberias", "Kibuts Gesher", 1990, ("Tiberias", "Haifa")),
    Site(
        "Jerusalem", "Jerusalem", 1990, ("Tel Aviv", "Jerusalem"), director_table=True
    ),
    Site("Eilat", "Eilat", 1990, ("Eilat",), keeps_actors=False),
    Site("Tel Aviv", "Tel Aviv", 2010, ("Tel Aviv", "Jerusalem")),
)
