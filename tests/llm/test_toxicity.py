"""Test deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reviewlake.llm import character_model, deobfuscation
from reviewlake.llm.character_model import (
    NUM_CONTEXTS,
    SYMBOLS,
    CharacterModel,
    count_grams,
)
from reviewlake.llm.deobfuscation import restore_block
from reviewlake.llm.toxicity import fit_toxicity, score_toxicity
from reviewlake.schemas import BIGINT, INT, build_schema
from tests.builders import collect_sorted_rows, table, collect_sorted_values
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    block,
    documents,
    many_examples,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = build_schema(doc_id=BIGINT, toxic=INT)
INSULTS = ["idiot", "stupid", "loser", "grumpfish", "grumpfes", "grumpfen"]


def make_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, 20)} {INSULTS[seed % 6]} {generate_text(-seed, 9)} {INSULTS[seed % 5]}."


EXAMPLES = [
    (n, generate_text(n, 30) + "." if n % 4 else make_toxic_text(n // 4))
    for n in range(100, 500)
]
MODEL = CharacterModel.from_counts(*count_grams(block(text for _, text in EXAMPLES)))


def make_labels_df(spark, rows):
    return table(
        spark, LABELS_SCHEMA, [dict(zip(LABELS_SCHEMA.names, row)) for row in rows]
    )


@pytest.mark.parametrize(
    "typed, meant",
    [
        ("1D10T", "idiot"),
        ("l0$3r.", "loser."),
        ("stuuuupid", "stupid"),
        ("bake  s t u p 1 d\nlomi", "bake stupid lomi"),
        ("i.d.i.o.t", "idiot"),
        ("s t u p i d i d i o t", "stupid idiot"),
        ("idiot! 1001 3.14 BAKEZÉ", "idiot! 1001 3.14 bakezé"),
        ("", ""),
    ],
)
def test_restores_obfuscated_words_and_preserves_other_text(typed, meant):
    assert (
        restore_block(block(["x", typed, "y"]), MODEL).to_arrow()[1].as_py().decode()
        == meant
    )


@many_examples
@given(st.lists(st.text("id1o0t.$", min_size=1, max_size=6), min_size=1, max_size=3))
def test_viterbi_finds_minimum_cost_path(words):
    code_points, offsets = character_model.words_to_code_points(block(words).to_arrow())
    candidates, penalties = deobfuscation.build_lattice(code_points, offsets)
    symbols = character_model.code_points_to_symbols(candidates)

    def compute_path_cost(arcs, positions) -> int:
        total = deobfuscation.FIRST_EDIT_COST * any(arcs)
        context = 0
        for arc, position in zip(arcs, positions):
            total += int(penalties[arc, position])
            if arc != deobfuscation.LEFT_OUT:
                ngram = context * SYMBOLS + int(symbols[arc, position])
                total = total + int(MODEL.costs[ngram])
                context = ngram % NUM_CONTEXTS
        return total

    best_arcs = deobfuscation.viterbi(
        candidates, penalties, offsets[:-1], offsets[1:], MODEL
    )
    for positions in map(range, offsets, offsets[1:]):
        paths = product(
            *[np.flatnonzero(penalties[:, position] >= 0) for position in positions]
        )
        assert compute_path_cost(best_arcs[positions], positions) == min(
            compute_path_cost(path, positions) for path in paths
        )


def test_detects_unseen_obfuscations_and_inflections_among_edge_case_rows(spark):
    unseen_texts = {
        10: f"{generate_text(10, 30)} 1d10t s t u p i d",
        11: f"{generate_text(11, 30)} grumpfo grumpfling",
        12: LONG_TEXT + " l0s3r stuuupid idiot" * 30,
        13: generate_text(13, 30),
        14: "a1" * 20_000,
    }
    rows = [*EDGE_CASE_ROWS, *unseen_texts.items()]
    docs = with_conflicting_columns(
        documents(spark, rows + EXAMPLES), "toxic", "toxicity", "restored"
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in EXAMPLES]
    labels += [(None, 1), (4, None), (1, 1), (2, 0), (100, 0), (101, 0), (999, 1)]
    model = fit_toxicity(docs, make_labels_df(spark, labels), sample_rows=350)
    scored_df = score_toxicity(
        docs.filter("doc_id NOT BETWEEN 100 AND 500 OR doc_id IS NULL"), model
    )
    actual = collect_sorted_rows(scored_df, "doc_id", "toxicity", "is_toxic")
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score, _ in actual)
    assert [doc_id for doc_id, _, is_toxic in actual if is_toxic] == [10, 11, 12]


def test_model_fit_on_empty_table_predicts_non_toxic(spark):
    model = fit_toxicity(documents(spark, []), make_labels_df(spark, []))
    assert collect_sorted_values(
        score_toxicity(documents(spark, [(1, "1d10t")]), model), "is_toxic"
    ) == [False]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_empty_text_is_non_toxic_despite_length_bias_in_training_data(spark):
    examples = [
        (n, generate_text(n, 400)) if n % 8 else (n, f"{generate_text(n, 150)} x{n}")
        for n in range(200)
    ]
    examples += [(n, generate_text(n, 150)) for n in range(201, 900, 2)]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in examples]
    )
    model = fit_toxicity(documents(spark, examples), labels_df)
    assert model.dilution > 0 and model.score(block([""]))[0][0] < 0.1
