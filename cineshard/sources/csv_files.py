"""CSV I/O for source files and fragments: a header row, multiline values and doubled quotes."""

import csv
import re
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, min_by

from cineshard.sources.schemas import Schema, to_ddl

# With the defaults for the last two options, Spark drops NULs and rewrites line endings in values.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
# Disable enforceSchema so that a header mismatch fails instead of populating the wrong columns.
_READ_OPTIONS = {**_DIALECT, "multiLine": "true", "enforceSchema": "false"}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Gzip is not splittable, so cap the records per file. Higher compression levels gain little on CSV.
_COMPRESSION_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": 500_000,
}

# Maps alternative header names in source files to their canonical column names.
HEADER_ALIASES = {"cast": "cast_list", "crew": "crew_list"}


class CsvDialect:
    """Reader configuration for loading CSV files with a given ``header`` line into ``schema``.

    Columns are matched by name and strings are preserved verbatim. Empty values, malformed values
    and missing columns become null; extra columns are ignored. Files without the table's first id
    column are rejected, since none of their rows would match in a join.

    Spark cannot split ``multiline`` files (values may span lines), so each is read by one task.
    """

    def __init__(self, header: str, schema: Schema, multiline: bool = True):
        self._wanted = schema
        self._titles = {
            HEADER_ALIASES.get(name, name): name for name in next(csv.reader([header]))
        }
        if not self._titles.keys() & schema.keys():
            raise ValueError(
                f"the header {header!r} has none of the columns {list(schema)}"
            )
        id_col = next(
            (name for name in schema if name.rpartition("_")[2] == "id"), None
        )
        if id_col and id_col not in self._titles:
            raise ValueError(f"the header {header!r} lacks the column {id_col}")
        types = {
            source_col: schema.get(name, "string")
            for name, source_col in self._titles.items()
        }
        self.schema = to_ddl(types)
        self.options = {**_READ_OPTIONS, "multiLine": multiline}
        if header.endswith("\r"):
            self.options["lineSep"] = "\r\n"

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df``, read with this dialect's schema and options, to the target schema."""
        exprs = {
            name: (
                f"`{self._titles[name]}`"
                if name in self._titles
                else f"CAST(NULL AS {data_type})"
            )
            for name, data_type in self._wanted.items()
        }
        return df.selectExpr(*(f"{expr} AS `{name}`" for name, expr in exprs.items()))


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a source CSV file or folder, detecting each file's :class:`CsvDialect`.

    An initial scan detects each file's header, line ending and quoted line breaks. Only files with
    quoted line breaks are unsplittable, so supply large tables that contain them as many files.
    """
    groups = _files_by_dialect(spark, path) or {(",".join(schema), False): [path]}
    dfs = []
    for (header, multiline), paths in groups.items():
        dialect = CsvDialect(header, schema, multiline)
        reader = spark.read.options(**dialect.options)
        dfs.append(
            dialect.conform(
                reader.csv(paths if len(groups) > 1 else path, dialect.schema)
            )
        )
    return reduce(DataFrame.unionByName, dfs)


def _files_by_dialect(
    spark: SparkSession, path: str
) -> dict[tuple[str, bool], list[str]]:
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "value",
        "_metadata.file_path",
        "if(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS number",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 AS open_quote""",
    )
    # collect_set makes Spark use hash aggregation; without it, the lines would be sorted by file.
    file_info = lines.groupBy("file_path").agg(
        min_by("value", "number"), collect_set("open_quote")
    )
    groups = defaultdict(list)
    for uri, header, open_quotes in sorted(file_info.collect()):
        groups[header, any(open_quotes)].append(uri_to_escaped_glob(uri))
    return groups


def uri_to_escaped_glob(uri: str) -> str:
    """Convert a file URI reported by Spark to a glob pattern that matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def write_csv(
    df: DataFrame, path: str, partition_by: str | None = None, compressed: bool = False
) -> None:
    """Write ``df`` to a new folder of CSV files that round-trip losslessly."""
    writer = df.write.options(
        **_WRITE_OPTIONS, **(_COMPRESSION_OPTIONS if compressed else {})
    )
    (writer.partitionBy(partition_by) if partition_by else writer).csv(path)


def read_written_csv(
    spark: SparkSession, path: str | list[str], schema: Schema
) -> DataFrame:
    """Recursively read :func:`write_csv` output whose columns exactly match ``schema``."""
    return spark.read.options(**_READ_OPTIONS, recursiveFileLookup=True).csv(
        path, to_ddl(schema)
    )
