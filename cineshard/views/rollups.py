"""Shared aggregates from which all insights are derived."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cineshard.operators.totals import union_and_sum
from cineshard.session import run_concurrently
from cineshard.sources.cleaning import LEGACY_RULES
from cineshard.sources.tables import Data, Tables
from cineshard.sources.workspace import materialize
from cineshard.views import audience

# Request fields used by the insights.
PREFERENCE_FIELDS = ("genres", "lang", "cities", "from_year")
PEOPLE_FIELDS = ("actors", "director")


class Rollups:
    """Aggregates computed on demand, each reading only the columns it needs.

    Under the legacy rules a list's placeholder counts as an item, to match the legacy reports.
    """

    def __init__(self, tables: Tables):
        self.tables = replace(tables, counts_placeholders=tables.rules is LEGACY_RULES)

    @staticmethod
    def of(spark: SparkSession, data: "Source") -> "Rollups":
        """Build rollups from a folder or tables, or return ``data`` if it is already a Rollups."""
        return data if isinstance(data, Rollups) else Rollups(Tables.open(spark, data))

    def requests(self) -> DataFrame:
        """Count ``requests`` by ``user_location``."""
        return audience.requests_by_location(self.tables)

    def wishes(self, field: str) -> DataFrame:
        """Count ``requests`` by ``user_location`` and one preference or people field."""
        return audience.requests_by_location(self.tables, field)

    def habits(self) -> DataFrame:
        """Return :meth:`wishes` for every preference ``field``, plus people field usage counts."""
        return audience.requests_by_location_per_field(
            self.tables, *PREFERENCE_FIELDS, uses=PEOPLE_FIELDS
        )

    def purchases(self) -> DataFrame:
        """Count ``purchases`` and sum ``tickets`` by ``user_location`` and ``city``."""
        return audience.purchases_by_location(self.tables, "city")

    def requested_languages(self) -> DataFrame:
        """Count ``requests`` by ``lang``, including those from unknown users."""
        return self.tables.stored("queries").value_counts("lang", "requests")

    def movie_genres(self) -> DataFrame:
        """Count ``movies`` rows by ``genres``."""
        return self.tables.stored("movies").value_counts("genres", "movies")


class MaterializedRollups(Rollups):
    """Precomputed rollups that let multiple insights share one pass over the data."""

    def __init__(self, tables: Tables):
        super().__init__(tables)
        request_counts = audience.requests_by_location_per_field(
            self.tables, *PREFERENCE_FIELDS, *PEOPLE_FIELDS, uses=PEOPLE_FIELDS
        )
        # Sort by field so that each insight can skip the Parquet pages of the other fields.
        request_counts = request_counts.sortWithinPartitions("field")
        other_rollups = [
            super().purchases(),
            super().requested_languages(),
            super().movie_genres(),
        ]
        self._wishes, self._purchases, self._languages, self._genres = run_concurrently(
            tables.spark, materialize, [request_counts, *other_rollups]
        )

    def requests(self) -> DataFrame:
        counts = self._wishes.filter("field IS NULL").select(
            "user_location", "requests"
        )
        return union_and_sum([counts], ["user_location"])

    def wishes(self, field: str) -> DataFrame:
        field_counts = self._wishes.filter(col("field") == field)
        return field_counts.select("user_location", "requests", field)

    def habits(self) -> DataFrame:
        return self._wishes.filter(
            col("field").isNull() | col("field").isin(*PREFERENCE_FIELDS)
        )

    def purchases(self) -> DataFrame:
        return self._purchases

    def requested_languages(self) -> DataFrame:
        return self._languages

    def movie_genres(self) -> DataFrame:
        return self._genres


Source = Data | Rollups
