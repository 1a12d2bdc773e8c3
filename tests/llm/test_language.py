"""Test cross-parsing against substring search, and language ID on two synthetic languages."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from reviewlake.llm.language import LanguageModel, fit_languages, identify_languages
from reviewlake.llm.suffix_automata import PADDING, SuffixAutomaton
from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    block,
    documents,
    sort_rows,
    many_examples,
    generate_text,
    with_conflicting_columns,
)

OTHER_LANGUAGE_SYLLABLES = "ab ek ol im un ar es it ov éz"


@many_examples
@given(st.text("abc", max_size=40), st.lists(st.text("abcd", max_size=20), min_size=1))
def test_phrase_counts_match_greedy_substring_search(exemplar, texts):
    def count_phrases_brute_force(text: str) -> int:
        count, phrase = 0, "?"
        for letter in text:
            phrase += letter
            if phrase not in exemplar:
                count, phrase = count + 1, letter
        return count

    padded_texts = np.array(
        [list(text.encode().ljust(20, bytes([PADDING]))) for text in texts], np.uint8
    )
    actual = SuffixAutomaton(exemplar.encode()).count_phrases(padded_texts.T)
    assert actual.tolist() == list(map(count_phrases_brute_force, texts))


def test_prediction_uses_full_text_and_is_independent_of_batch_and_case():
    model = LanguageModel(
        {
            "one": generate_text(1, 2000),
            "two": generate_text(2, 300, OTHER_LANGUAGE_SYLLABLES),
        }
    )
    mixed_text = (
        f"{generate_text(3, 200)} {generate_text(4, 900, OTHER_LANGUAGE_SYLLABLES)}"
    )
    languages, scores = model.predict(
        block([" x ", mixed_text, generate_text(5, 8), mixed_text.upper()])
    )
    assert languages.to_pylist()[1:] == ["two", "one", "two"]
    assert scores[1] == scores[3] == model.predict(block([mixed_text]))[1][0]


def test_ties_are_broken_alphabetically():
    languages, scores = LanguageModel({"b": "same", "a": "same"}).predict(
        block(["same"])
    )
    assert (languages.to_pylist(), scores.tolist()) == (["a"], [0])


def test_fit_and_predict_handle_edge_case_rows(spark):
    training_rows = [(*row, "one") for row in EDGE_CASE_ROWS] + [
        (7, generate_text(7, 300, OTHER_LANGUAGE_SYLLABLES), "two")
    ] * 600
    training_rows += [(8, "123", "letterless"), (9, generate_text(9, 50), None)]
    model = fit_languages(
        with_conflicting_columns(documents(spark, training_rows), "draw", "passage")
    )
    assert model.languages == ["one", "two"]

    rows = [*EDGE_CASE_ROWS, (10, generate_text(10, 20, OTHER_LANGUAGE_SYLLABLES))]
    docs = with_conflicting_columns(documents(spark, rows), "lang_pred", "lang_score")
    actual = collect_sorted_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "lang_score"
    )
    expected = [
        (doc_id, "one" if len(text or "") > 9 else "und")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert [row[:2] for row in actual] == sort_rows([*expected, (10, "two")])
    assert all(
        score == 0 if lang == "und" else 0 < score < 1 for _, lang, score in actual
    )


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    model = fit_languages(documents(spark, []))
    predictions_df = identify_languages(documents(spark, [(1, "words")]), model)
    assert collect_sorted_rows(predictions_df, "lang_pred", "lang_score") == [
        ("und", 0)
    ]
    assert identify_languages(documents(spark, []), model).collect() == []
