"""Offline lexicon-based sentiment scoring, computed entirely in the JVM.

Each comment is first encoded as one symbol per word, so "not very good" becomes ``!.p``. Negation
handling and hit counting are then plain string operations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.numbers import rounded_ratio
from reviewlake.functions.text import words
from reviewlake.operators.joins import salted_join
from reviewlake.schemas import NEGATIVE, NEUTRAL, POSITIVE, ROW_KEY
from reviewlake.sentiment.calls import Classifier, LexiconClassifier

MAX_INLINE_TERMS = 10_000

_KIND_SYMBOLS = {POSITIVE: "p", NEGATIVE: "n", "negator": "!"}
_OTHER_WORD_SYMBOL = "."


def score_comments(
    rows: DataFrame, lexicon: DataFrame, max_inline: int = MAX_INLINE_TERMS
) -> DataFrame:
    """Add positive and negative hit counts, a score from -1 to 1 and a label based on its sign.

    A negator flips the polarity of the word directly after it. Up to ``max_inline`` terms are
    inlined in the query plan to avoid a shuffle; a larger lexicon is joined to the exploded words.
    """
    terms = lexicon.select("term", "kind").take(max_inline + 1)
    encoded_df = (
        _encode_words_inline(rows, terms)
        if len(terms) <= max_inline
        else _encode_words_by_join(rows, lexicon)
    )
    positive = F.col("positive_hits")
    negative = F.col("negative_hits")
    hit_counts = {
        "positive_hits": F.regexp_count("_marks", F.lit("(?<!!)p|!n")),
        "negative_hits": F.regexp_count("_marks", F.lit("(?<!!)n|!p")),
    }
    net_hits = (positive - negative).cast("bigint")
    label = (
        F.when(net_hits > 0, POSITIVE).when(net_hits < 0, NEGATIVE).otherwise(NEUTRAL)
    )
    score = F.coalesce(rounded_ratio(net_hits, positive + negative, 4), F.lit(0.0))
    return (
        encoded_df.withColumns(hit_counts)
        .withColumns({"sentiment_score": score, "sentiment_label": label})
        .drop("_marks")
    )


def offline_classifier(
    rows: DataFrame, lexicon: DataFrame, max_inline: int = MAX_INLINE_TERMS
) -> tuple[DataFrame, Classifier]:
    """Return the rows to classify and a batch classifier backed by the lexicon.

    Up to ``max_inline`` terms are serialized with every task. A larger lexicon is joined to the
    words first, and each word is replaced by its lexicon kind, which is all the classifier needs.
    """
    terms = lexicon.select("term", "kind").take(max_inline + 1)
    if len(terms) <= max_inline:
        return rows, LexiconClassifier(dict(terms))
    kind_by_symbol = F.create_map(
        *[
            F.lit(item)
            for kind, symbol in _KIND_SYMBOLS.items()
            for item in (symbol, kind)
        ]
    )
    word_kinds = F.transform(
        F.split("_marks", ""), lambda symbol: kind_by_symbol[symbol]
    )
    encoded_df = _encode_words_by_join(rows, lexicon).withColumn(
        "comment", F.array_join(word_kinds, " ", "other")
    )
    return encoded_df.drop("_marks"), LexiconClassifier(
        {kind: kind for kind in _KIND_SYMBOLS}
    )


def _encode_words_inline(rows: DataFrame, terms: list) -> DataFrame:
    def encode_word(word: Column) -> Column:
        # Most words are not in the lexicon, so check that case first.
        case = F.when(~word.isin([term for term, _ in terms]), _OTHER_WORD_SYMBOL)
        for kind, symbol in _KIND_SYMBOLS.items():
            case = case.when(
                word.isin([term for term, term_kind in terms if term_kind == kind]),
                symbol,
            )
        return case.otherwise(_OTHER_WORD_SYMBOL)

    return rows.withColumn(
        "_marks", F.array_join(F.transform(_comment_words(), encode_word), "")
    )


def _encode_words_by_join(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    keyed_df = rows.withColumn("_row", F.struct(*ROW_KEY))
    tokens_df = keyed_df.select(
        "_row", F.posexplode_outer(_comment_words()).alias("pos", "term")
    )
    cases = [
        F.when(F.col("kind") == kind, symbol) for kind, symbol in _KIND_SYMBOLS.items()
    ]
    word_symbol = F.coalesce(*cases, F.lit(_OTHER_WORD_SYMBOL)).alias("mark")
    sorted_symbols = F.sort_array(F.collect_set(F.struct("pos", word_symbol)))
    symbols_df = (
        salted_join(tokens_df, lexicon, ["term"], "left", spread_by=["_row"])
        .groupBy("_row")
        .agg(F.array_join(sorted_symbols["mark"], "").alias("_marks"))
    )
    return keyed_df.join(symbols_df, "_row").select(*rows.columns, "_marks")


def _comment_words() -> Column:
    return words(F.lower("comment"))
