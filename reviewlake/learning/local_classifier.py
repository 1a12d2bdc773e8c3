"""A local sentiment classifier trained on labels previously produced by a hosted model.

Uses naive Bayes over hashed terms, so training takes a single pass and the model has a fixed size.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.numbers import ratio
from reviewlake.functions.times import day_of
from reviewlake.learning.features import with_terms
from reviewlake.operators.grouping import with_total
from reviewlake.schemas import LABELS
from reviewlake.sentiment.labellers import Labeller

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
TEST_DAYS = 14

_NUM_FEATURES = 2**16
_SMOOTHING = 0.3


def with_split(
    reviews: DataFrame, end_date: date | None, test_days: int = TEST_DAYS
) -> DataFrame:
    """Add a time-based train/test ``split`` column.

    The most recently ingested reviews are held out to estimate performance on future data.
    """
    is_recent = F.datediff(F.lit(end_date), day_of("ingest_ts")) < test_days
    is_labelled = F.col("sentiment_label").isin(*LABELS)
    split = (
        F.when(is_labelled & is_recent, TEST)
        .when(is_labelled, TRAIN)
        .otherwise(UNLABELLED)
    )
    return reviews.withColumn("split", split)


def train(reviews: DataFrame, model_path: str) -> None:
    """Train on labelled comments and save the model to ``model_path``, which must not exist."""
    label_index = F.array_position(F.lit(list(LABELS)), F.col("sentiment_label")) - 1
    labelled = reviews.filter(F.col("sentiment_label").isin(*LABELS))
    examples = with_terms(labelled).select(label_index.alias("label"), "terms")
    # Add one empty example per label to smooth the priors and reserve indices for unseen labels.
    empty_examples = reviews.sparkSession.range(len(LABELS), numPartitions=1).select(
        "id", F.array()
    )
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING),
    ]
    Pipeline(stages=stages).fit(examples.union(empty_examples)).save(model_path)


def predict(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_label`` and its probability, ``confidence``, using the saved model."""
    scored = PipelineModel.load(model_path).transform(with_terms(df))
    return scored.select(
        *df.columns,
        F.lit(list(LABELS))[F.col("prediction").cast("int")].alias("predicted_label"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute ``recall`` per true label, plus a total row in which it equals overall accuracy."""
    correct_count = F.count_if(
        F.col("predicted_label") == F.col("sentiment_label")
    ).alias("correct")
    label_counts = predictions.groupBy("sentiment_label").agg(
        F.count("*").alias("reviews"), correct_count
    )
    recall = ratio(F.col("correct"), F.col("reviews"))
    return with_total(label_counts, ["reviews", "correct"]).withColumn("recall", recall)


def load_model_labeller(model_path: str) -> Labeller:
    """Return a ``Labeller`` that labels reviews during loads using the saved model."""
    return lambda df: predict(df, model_path).withColumn(
        "sentiment_label", F.col("predicted_label")
    )
