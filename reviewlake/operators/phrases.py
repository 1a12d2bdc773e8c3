"""Match phrases from a lookup table, such as brands or keywords, against a text column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reviewlake.functions.text import fold, mentions
from reviewlake.operators.joins import salted_join

MAX_INLINE_PHRASES = 2_000
HEAD_LENGTH = 4


def find_phrases(
    df: DataFrame,
    text: str,
    phrases: DataFrame,
    *,
    whole_words: bool,
    row_key: Sequence[str],
    max_inline: int = MAX_INLINE_PHRASES,
) -> DataFrame:
    """Add ``found``, an array of each distinct ``value`` whose ``phrase`` occurs in ``text``.

    Matching ignores case and Unicode normalization form. Up to ``max_inline`` phrases are inlined
    in the query plan to avoid a shuffle. Longer lists are joined to the texts on phrase prefix.
    """
    entries = phrases.select(fold(F.col("phrase")).alias("phrase"), "value").select(
        F.struct("phrase", "value").alias("entry")
    )
    normalized = df.withColumn("_text", fold(F.col(text)))
    inline_entries = entries.select(F.to_json("entry")).take(max_inline + 1)
    if len(inline_entries) <= max_inline:
        entries_json = F.lit(f"[{','.join(entry for (entry,) in inline_entries)}]")
        candidates = F.from_json(
            entries_json, ArrayType(entries.schema["entry"].dataType)
        )
    else:
        normalized = _with_candidates(normalized, entries, row_key)
        candidates = F.coalesce(F.col("_candidates"), F.array())

    match_func = mentions if whole_words else F.contains
    matches = F.filter(
        candidates, lambda entry: match_func(F.col("_text"), entry["phrase"])
    )
    return normalized.select(
        *df.columns, F.array_distinct(matches["value"]).alias("found")
    )


def _with_candidates(
    df: DataFrame, entries: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Add ``_candidates``, the entries whose phrase prefix occurs in the row's text."""
    text = F.col("_text")

    def char_ngrams(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(text) + 1)
        return F.transform(starts, lambda start: F.substring(text, start, n))

    ngrams = F.array_distinct(
        F.concat(*[char_ngrams(n) for n in range(HEAD_LENGTH + 1)])
    )
    hashed = df.withColumn("_digest", F.sha2(text, 256))
    texts = hashed.select("_digest", "_text").distinct()
    prefix_matches = salted_join(
        texts.select("_digest", F.explode(ngrams).alias("head")),
        entries.withColumn("head", F.substring("entry.phrase", 1, HEAD_LENGTH)),
        ["head"],
        spread_by=["_digest"],
    )
    candidates = prefix_matches.groupBy("_digest").agg(
        F.collect_list("entry").alias("_candidates")
    )
    return salted_join(hashed, candidates, ["_digest"], "left", spread_by=row_key)
