"""Text feature extraction from review comments for Spark ML."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.text import fold, words


def with_terms(df: DataFrame) -> DataFrame:
    """Add a ``terms`` column with the unigrams and bigrams of the normalized comment.

    Bigrams are needed because they capture negation and most Vietnamese words have two syllables.
    """
    next_words = F.slice("_words", 2, F.size("_words"))
    bigrams = F.transform(
        next_words, lambda word, i: F.concat_ws(" ", F.get("_words", i), word)
    )
    return (
        df.withColumn("_words", words(fold(F.col("comment"))))
        .withColumn("terms", F.concat("_words", bigrams))
        .drop("_words")
    )
