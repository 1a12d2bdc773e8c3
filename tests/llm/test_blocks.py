from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlake.llm.blocks import annotate
from reviewlake.llm.words import ALPHANUMERIC, NOT_SPACE, split_words
from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    VERY_LONG_TEXT,
    block,
    documents,
    many_examples,
    plain_words,
    with_conflicting_columns,
)


def unpack_words(words) -> list[list[bytes]]:
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@many_examples
@given(
    st.lists(st.none() | st.text("aZ9É_ \n\x0b\x1c\xa0\x00👍", max_size=8), min_size=1)
)
def test_split_words_respects_text_boundaries_and_lowercases_only_ascii(texts):
    assert unpack_words(split_words(block(texts), ALPHANUMERIC)) == list(
        map(plain_words, texts)
    )
    whitespace_tokens = [(text or "").encode().lower().split() for text in texts]
    assert unpack_words(split_words(block(texts), NOT_SPACE)) == whitespace_tokens


def test_blocks_keep_texts_intact_and_isolate_oversized_text():
    blocks = block(["ab", "", "cd", "efghij", "k"]).blocks(4)
    expected = [[b"ab", b"", b"cd"], [b"efghij"], [b"k"]]
    assert [text_block.to_arrow().to_pylist() for _, text_block in blocks] == expected


def test_filter_on_annotation_evaluates_udf_once_without_shuffle(spark, capsys):
    def count_words(texts):
        return [split_words(texts, NOT_SPACE).counts]

    docs_df = with_conflicting_columns(
        documents(spark, [(1, None), (2, VERY_LONG_TEXT)]), "n"
    )
    counts_df = annotate(docs_df, F.col("text"), "n long", count_words).filter("n > 0")
    assert collect_sorted_rows(counts_df, "doc_id", "n", "`a.b c`") == [
        (2, 600_000, "clash")
    ]
    counts_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
