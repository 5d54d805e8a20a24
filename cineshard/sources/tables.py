"""Discovery and loading of the cinema chain's tables in a data folder."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cineshard.domain import DEFAULT_SITES, MISSING_TEXT, Site
from cineshard.operators.totals import stack
from cineshard.sources.cleaning import RULES, RuleSet, StoredTable
from cineshard.sources.csv_files import read_csv
from cineshard.sources.filesystem import FileSystem
from cineshard.sources.schemas import CLEAN, CREDIT_DELIVERIES, RAW, to_ddl

log = logging.getLogger(__name__)

CLEAN_SUFFIX = "clean.parquet"
RAW_FORMATS = ("parquet", "csv")

# Sidecar table where the cleaning job saves real movie text values that look missing once cleaned.
LOOKALIKE_TEXTS = "movies.lookalikes.parquet"
_LOOKALIKES_SCHEMA = {"movie_id": "bigint", "field": "string", "text": "string"}

# Site rules are inlined as literals in query plans, so their number is capped.
MAX_SITES = 1000


def read_sites(rules_df: DataFrame) -> tuple[Site, ...]:
    """Validate a DataFrame with the site_rules columns and return its sites, sorted by name."""
    rows = rules_df.select(*RAW["site_rules"]).take(MAX_SITES + 1)
    if not 0 < len(rows) <= MAX_SITES:
        raise ValueError(f"site rules must have between 1 and {MAX_SITES} rows")
    if any(None in (*row, *(row.cities or ())) for row in rows):
        raise ValueError("site rules must not have nulls")
    for key in ("site", "home_location"):
        if len({row[key] for row in rows}) < len(rows):
            raise ValueError(f"site rules must not repeat a {key}")
    return tuple(
        Site(name, home_location, min_year, tuple(cities), *flags)
        for name, home_location, min_year, cities, *flags in sorted(rows)
    )


@dataclass(frozen=True, eq=False)
class Tables:
    """A reader for the raw or clean tables in a data folder.

    Each table is read from the cleaning job's ``NAME.clean.parquet`` file or folder, falling back
    to the raw ``NAME.parquet`` or ``NAME.csv`` with ``rules`` applied on read. ``frames`` holds
    raw DataFrames that override stored tables, and ``design`` overrides site_rules.
    If ``counts_placeholders`` is set, list placeholders are treated as regular items.
    """

    spark: SparkSession
    folder: str | None = None
    frames: Mapping[str, DataFrame] = field(default_factory=dict)
    design: Sequence[Site] | None = None
    rules: RuleSet = field(default_factory=lambda: RULES, repr=False)
    counts_placeholders: bool = False

    @classmethod
    def open(cls, spark: SparkSession, data: "Data") -> "Tables":
        """Open the folder ``data``, or return ``data`` as is if it is a ``Tables`` instance."""
        return data if isinstance(data, Tables) else cls(spark, str(data).rstrip("/"))

    def replacing(self, **frames: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden by raw DataFrames."""
        return replace(self, frames={**self.frames, **frames})

    def raw_parts(self, name: str) -> tuple[str, ...]:
        """Return the raw table names that make up ``name``: one per batch for unmerged credits."""
        if (
            name == "credits"
            and name not in self.frames
            and not self._holds(name, *RAW_FORMATS)
        ):
            return CREDIT_DELIVERIES
        return (name,)

    def raw_format(self, name: str) -> str | None:
        """Return a raw table's file format, or None if it was supplied as a DataFrame."""
        if name in self.frames:
            return None
        for file_format in RAW_FORMATS:
            if self._holds(name, file_format):
                return file_format
        raise FileNotFoundError(
            f"{self.folder} holds neither {name}.parquet nor {name}.csv"
        )

    def raw(self, name: str) -> DataFrame:
        """Read a raw table without applying cleaning rules."""
        return stack(map(self._read_raw, self.raw_parts(name)))

    def stored(self, name: str) -> StoredTable:
        """Load one of the five source tables, preferring the clean version if available."""
        if name in self.frames or not self._holds(name, CLEAN_SUFFIX):
            df = self.raw(name)
            rules = self.rules.get(name, {})
        else:
            reader = self.spark.read.schema(to_ddl(CLEAN[name]))
            df = reader.parquet(f"{self.folder}/{name}.{CLEAN_SUFFIX}")
            rules = {}
        return StoredTable(name, df, rules, self.counts_placeholders)

    @cached_property
    def sites(self) -> tuple[Site, ...]:
        """The sites from ``design`` or the site_rules table, falling back to the default design."""
        if self.design is not None:
            return tuple(self.design)
        if "site_rules" in self.frames or self._holds("site_rules", "parquet"):
            return read_sites(self.raw("site_rules"))
        log.warning(
            "%s holds no site_rules.parquet; using the default design", self.folder
        )
        return DEFAULT_SITES

    @cached_property
    def users(self) -> DataFrame:
        return self.stored("users").rows

    @cached_property
    def tickets(self) -> DataFrame:
        return self.stored("tickets").rows

    def requests(self, *fields: str) -> DataFrame:
        """Select ``user_id`` and ``fields`` from requests. Lists omit placeholders by default."""
        return self.stored("queries").select(["user_id", *fields])

    def movies(self, *fields: str) -> DataFrame:
        """Select ``movie_id`` and ``fields`` from movies. Lists omit placeholders by default."""
        return self.stored("movies").select(["movie_id", *fields])

    def movie_texts(self, field: str) -> DataFrame:
        """Return ``movie_id`` and the original text of ``field`` for rows where it is not null."""
        movies = self.stored("movies")
        texts = movies.rows.select("movie_id", field).dropna(subset=field)
        if field in movies.rules:
            return texts
        texts = texts.filter(col(field) != MISSING_TEXT)
        if not self._files.exists(path := f"{self.folder}/{LOOKALIKE_TEXTS}"):
            return texts
        sidecar = self.spark.read.schema(to_ddl(_LOOKALIKES_SCHEMA)).parquet(path)
        return texts.union(sidecar.filter(col("field") == field).drop("field"))

    def lookalike_texts(self) -> DataFrame:
        """Return the titles and overviews that are empty or collide with the placeholder."""
        texts = stack(
            self.movie_texts(name)
            .select("movie_id", lit(name), name)
            .toDF(*_LOOKALIKES_SCHEMA)
            for name in ("title", "overview")
        )
        return texts.filter(col("text").isin("", MISSING_TEXT))

    def credits(self, *fields: str) -> DataFrame:
        """Select ``movie_id`` and ``fields`` from credits. Lists omit placeholders by default."""
        return (
            self.stored("credits")
            .select(["id", *fields])
            .withColumnRenamed("id", "movie_id")
        )

    def _read_raw(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.raw_format(name) == "csv":
            if name not in self._deliveries:
                path = f"{self.folder}/{name}.csv"
                self._deliveries[name] = read_csv(self.spark, path, RAW[name])
            return self._deliveries[name]
        return self.spark.read.schema(to_ddl(RAW[name])).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def _holds(self, name: str, *suffixes: str) -> bool:
        if self.folder is None:
            return False
        return any(
            self._files.exists(f"{self.folder}/{name}.{suffix}") for suffix in suffixes
        )

    @cached_property
    def _deliveries(self) -> dict[str, DataFrame]:
        """A cache of opened CSV tables, since opening one requires a scan of its files."""
        return {}

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.folder)


Data = str | Tables
