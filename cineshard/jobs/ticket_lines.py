"""Parse raw point-of-sale CSV lines into typed purchases; flag and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get, when

from cineshard.functions.csv_line import (
    parse_integer_field,
    unquote_field,
    split_fields,
)
from cineshard.operators.shaping import evaluate_once
from cineshard.sources.output import OutputFolder
from cineshard.sources.schemas import RAW
from cineshard.sources.tables import Data, Tables
from cineshard.sources.workspace import materialize

_FIELDS = RAW["tickets"]
HEADER_LINE = ",".join(_FIELDS)


def with_ticket_fields(messages_df: DataFrame) -> DataFrame:
    """Parse ``csv_line`` into the five ticket columns and add a ``malformed`` flag.

    A line is malformed unless it has five fields and each numeric field is empty or an integer
    within its type's range. Invalid fields become null; the line's other fields are preserved.
    """
    split_df = evaluate_once(
        messages_df, ["*"], [split_fields(col("csv_line")).alias("fields")]
    )
    fields_df = split_df.select(
        *messages_df.columns,
        array_size("fields").alias("field_count"),
        *(
            unquote_field(get("fields", i)).alias(name)
            for i, name in enumerate(_FIELDS)
        ),
    )
    numeric_cols = {
        name: parse_integer_field(col(name), dtype)
        for name, dtype in _FIELDS.items()
        if dtype != "string"
    }
    is_malformed = ~col("field_count").eqNullSafe(len(_FIELDS))
    for name, parsed_col in numeric_cols.items():
        is_malformed |= col(name).isNotNull() & parsed_col.isNull()
    return fields_df.withColumns({**numeric_cols, "malformed": is_malformed}).drop(
        "field_count"
    )


def parse_ticket_lines(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Return one typed row per distinct feed message, skipping header lines.

    Malformed lines are also written, as raw text, to the ``quarantine`` table in ``output_dir``.
    """
    messages_df = (
        Tables.open(spark, data).raw("ticket_feed").select("message_id", "csv_line")
    )
    lines_df = messages_df.filter(~col("csv_line").eqNullSafe(HEADER_LINE)).distinct()
    text_if_malformed = when(col("malformed"), col("csv_line"))
    parsed_df = materialize(
        with_ticket_fields(lines_df).withColumn("csv_line", text_if_malformed)
    )
    OutputFolder.given_or_new(spark, output_dir, "ticket-lines").save(
        "quarantine", parsed_df.filter("malformed").select("message_id", "csv_line")
    )
    return parsed_df.drop("csv_line")
