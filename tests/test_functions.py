import json
import unicodedata
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reviewlake.functions import documents, keys, numbers, text, times
from reviewlake.schemas import STAGED
from tests.builders import review, table

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def evaluate(spark):
    """Apply a column function to lists of values, one list per argument."""

    def apply(function, *columns):
        arrow_table = pa.table(
            {f"c{i}": list(values) for i, values in enumerate(columns)}
        )
        schema = from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
        df = spark.createDataFrame(arrow_table, schema)
        return (
            df.select(function(*map(F.col, df.columns))).toArrow().column(0).to_pylist()
        )

    return apply


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            numbers.item_number,
            {"007": 7, "9" * 18: 10**18 - 1, "9" * 19: None, "1\n": None},
        ),
        (
            numbers.whole_number,
            {" 4 ": 4, "-1": -1, "4.7": None, "abc": None, "9" * 11: None},
        ),
        (
            numbers.delivery_days,
            {"2-4 ngày": 4, "05": 5, "3 " + "1" * 10: None, "soon": None},
        ),
        (
            numbers.price_amount,
            {"₫189.000 - ₫2": 189_000, "1,5..6": 15, "1" * 13: None, "": None},
        ),
        (numbers.price_amount, {"1." * 20_000: None}),
    ],
)
def test_numeric_parsers_return_value_or_null(evaluate, function, cases):
    assert evaluate(function, cases) == list(cases.values())


@few_examples
@given(
    st.lists(st.tuples(st.integers(-(10**9), 10**9), st.integers(1, 400)), min_size=50)
)
def test_ratios_round_half_away_from_zero(evaluate, pairs):
    pairs += [(201, 200), (-201, 200), (41, 40), (-1, 1000)]
    actual = evaluate(
        lambda numerator, denominator: numbers.rounded_ratio(numerator, denominator, 2),
        *zip(*pairs),
    )
    expected = [
        (Decimal(n) / d).quantize(Decimal("0.01"), ROUND_HALF_UP) for n, d in pairs
    ]
    assert actual == [float(value) for value in expected]
    assert str(actual[-1]) == "0.0"


def test_sortable_ratio_exceeds_double_precision(evaluate):
    n = 10**12
    assert (n - 1) / n == n / (n + 1)
    smaller, larger = evaluate(numbers.sortable_ratio, [n - 1, n], [n, n + 1])
    assert smaller < larger


@few_examples
@given(
    st.lists(
        st.text(" \t\n\x1c\x85\xa0\u2003\u3000\u200baĐỐo\u0302\u0301"), min_size=50
    )
)
def test_whitespace_stripping_and_normalisation_match_python(evaluate, texts):
    assert evaluate(text.strip_whitespace, texts) == [t.strip() for t in texts]
    assert evaluate(text.fold, texts) == [
        unicodedata.normalize("NFC", t.lower()) for t in texts
    ]


def test_mentions_matches_literal_text_bounded_by_non_letters(evaluate):
    cases = {
        ("1fake!", "fake"): True,
        ("faker, fake", "fake"): True,
        ("đfake", "fake"): False,
        ("hàng giảm giá", "hàng giả"): False,
        (r"a c++ \E(x)", r"c++ \E(x)"): True,
        ("axb a.bc", "a.b"): False,
    }
    assert evaluate(text.mentions, *zip(*cases)) == list(cases.values())


def test_json_parser_accepts_only_a_single_complete_object(evaluate):
    # Synthetic, deliberately invalid payloads.
    invalid = [
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1},{}',
        '{"a":1}]',
        '[{"a":1}]',
        '{"a":1',
    ]
    invalid += [
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"b":"\\x"}',
        '{"b":"\t"}',
        '{"b":01}',
    ]
    invalid += ["null", "1", "", None]
    valid = {
        ' {"a": 1}\n': "1",
        "{}": None,
        '{"n": [], "a": "x"}': "x",
        '{"n": 3, "a": "y"}': "y",
    }
    assert all(isinstance(json.loads(body), dict) for body in valid)

    def parse(body):
        return documents.parse_json_object(body, "a: STRING, n: STRUCT<m: STRING>")

    assert evaluate(documents.is_json_object, invalid) == [False] * len(invalid)
    assert evaluate(parse, invalid) == [None] * len(invalid)
    assert [document["a"] for document in evaluate(parse, valid)] == list(
        valid.values()
    )


def test_trailing_content_cannot_bypass_strict_json_parsing(evaluate):
    def is_object(body: str) -> bool:
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    # Synthetic suffixes that try to close any JSON wrapper around the body.
    fragments = ["", " ", "]", "}", ",", "{}", '],"x":[1', '],"closed":true}', "<html>"]
    fragments += ['{"_seal":""}', '],"values":[{},{}', ',{"a":"', ',{"b":[1']
    bodies = ['{"a":"1"}' + "".join(suffix) for suffix in product(fragments, repeat=3)]
    expected = list(map(is_object, bodies))
    assert evaluate(documents.is_json_object, bodies) == expected
    parsed = evaluate(
        lambda body: documents.parse_json_object(body, "a: STRING"), bodies
    )
    assert parsed == [{"a": "1"} if is_valid else None for is_valid in expected]


def test_time_arithmetic_ignores_session_time_zone(evaluate, like_a_cluster):
    dst_gap_ts = datetime(2026, 3, 8, 2, 30)
    assert evaluate(lambda _: times.hour_of("c0"), [dst_gap_ts]) == [
        datetime(2026, 3, 8, 2)
    ]
    assert evaluate(times.from_epoch_seconds, [1_772_937_000, 2**62]) == [
        dst_gap_ts,
        None,
    ]
    period = timedelta(seconds=4.1)
    boundary_times = [
        datetime(1970, 1, 1) + timedelta(seconds=s) for s in (-0.000001, 4.099999, 4.1)
    ]
    assert evaluate(lambda _: times.period_number("c0", period), boundary_times) == [
        -1,
        0,
        1,
    ]


def test_warehouse_keys_delimit_fields_while_load_key_collides(spark):
    rows = [
        review(1, item_id=1, reviewer_name="23x"),
        review(2, item_id=12, reviewer_name="3x"),
    ]
    key_exprs = [
        keys.product_key(),
        keys.review_key(),
        keys.load_key(*keys.REVIEW_KEY_COLUMNS),
    ]
    first, second = table(spark, STAGED, rows).select(key_exprs).collect()
    assert first[0] == "551624a6909974aab388f7a71c91fd6f"
    assert first[1] != second[1] and first[2] == second[2]
