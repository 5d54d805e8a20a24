"""Naive Bayes over hashed tokens, for entities that span any number of rows.

Training is a single aggregation pass, and log-likelihoods are summed across an entity's rows. The
rows of one user or movie are therefore never collected, and the model size is independent of the
vocabulary.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, col, element_at, expr

from cineshard.functions.measures import text_array


def is_held_out(id_col: str) -> Column:
    """Return whether an id is in the 20% holdout set used for evaluation."""
    return col(id_col) % 5 == 0


def train(
    examples: DataFrame, labels: Sequence[str], num_features: int
) -> PipelineModel:
    """Train on rows of ``tokens``, ``label`` and ``weight``. Each of ``labels`` must occur."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features
    )
    label_index = array_position(text_array(labels), col("label")) - 1
    indexed = examples.withColumn("label", label_index).filter("label >= 0")
    nb_model = NaiveBayes(weightCol="weight", smoothing=0.1).fit(
        hashing_tf.transform(indexed)
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=list(labels)
    )
    return PipelineModel([hashing_tf, nb_model, label_converter])


def predict(model: PipelineModel, df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``by`` and the label ``predicted`` from the ``tokens`` of all rows in each group."""
    _, nb_model, label_converter = model.stages
    scored = model.transform(df).select(
        *by, vector_to_array("rawPrediction").alias("odds")
    )
    # Every row's raw score includes the log prior, which must count only once per group.
    scores_sql = ", ".join(
        f"sum(odds[{label_index}]) - (count(*) - 1) * {float(log_prior)!r}D"
        for label_index, log_prior in enumerate(nb_model.pi)
    )
    best_position = array_position("odds", array_max("odds")).cast("int")
    return (
        scored.groupBy(*by)
        .agg(expr(f"array({scores_sql}) AS odds"))
        .select(
            *by,
            element_at(text_array(label_converter.getLabels()), best_position).alias(
                "predicted"
            ),
        )
    )
