import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, sha1

from cineshard.operators.shaping import (
    constant_rows,
    evaluate_once,
    repartition_for_parallelism,
)
from tests.support import bag, physical_plan


@pytest.mark.parametrize(("groups_per_core", "shuffled"), [(0, True), (4, False)])
def test_repartitions_only_unsplittable_files(
    spark, tmp_path, groups_per_core, shuffled
):
    cores = spark.sparkContext.defaultParallelism
    if cores < 2:
        pytest.skip("there is nothing to spread over")
    noise = np.random.default_rng(0).random(cores * 500_000)
    row_group_size = len(noise) // max(groups_per_core * cores, 1)
    pq.write_table(
        pa.table({"noise": noise}),
        tmp_path / "t.parquet",
        row_group_size=row_group_size,
    )
    result_df = repartition_for_parallelism(spark.read.parquet(f"{tmp_path}/t.parquet"))
    assert ("Exchange" in physical_plan(result_df)) == shuffled


def test_filter_does_not_reevaluate_expensive_expression(spark):
    digest_col = sha1(col("id").cast("string")).alias("digest")
    baseline_df = spark.range(50).select("id", digest_col).filter("digest < '8'")
    result_df = evaluate_once(spark.range(50), ["id"], [digest_col]).filter(
        "digest < '8'"
    )
    assert [physical_plan(df).count("sha1") for df in (baseline_df, result_df)] == [
        2,
        1,
    ]
    assert bag(result_df) == bag(baseline_df)


def test_constant_rows_preserves_types_and_values(spark):
    schema = {"name": "string", "items": "array<string>", "number": "bigint"}
    for rows in ([], [('O\'B \\ "x" 🎬', [], 2**63 - 1), (None, None, None)]):
        result_df = constant_rows(spark, schema, rows)
        assert (dict(result_df.dtypes), bag(result_df)) == (schema, bag(rows))
