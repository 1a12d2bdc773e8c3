"""Extract product listings from captured search responses."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.collection.payloads import (
    SEARCHES,
    SEARCH_HTML,
    SEARCH_JSON,
    is_captured_from,
)
from reviewlake.functions.documents import parse_json_object, evaluate_once
from reviewlake.functions.text import WHITESPACE
from reviewlake.operators.grouping import first_per_key
from reviewlake.schemas import LAZADA, PRODUCT_KEY, SHOPEE

PRODUCTS_PER_SEARCH = 10

# Regex patterns for IDs and names in the marketplaces' search pages.
SHOPEE_ITEM_ID_PATTERN = r'"itemid":([0-9]+)'
SHOPEE_SHOP_ID_PATTERN = r'"shopid":([0-9]+)'
LAZADA_ITEM_ID_PATTERN = rf'"itemId"{WHITESPACE}*:{WHITESPACE}*"([0-9]+)"'
LAZADA_NAME_PATTERN = rf'"name"{WHITESPACE}*:{WHITESPACE}*"([^"]+)"'

_ITEM_FIELDS = "itemid: STRING, shopid: STRING, name: STRING"
_ITEMS_TYPE = f"ARRAY<STRUCT<{_ITEM_FIELDS}, item_basic: STRUCT<{_ITEM_FIELDS}>>>"
_SHOPEE_SEARCH_SCHEMA = f"data: STRUCT<items: {_ITEMS_TYPE}>, items: {_ITEMS_TYPE}"


def extract_product_listings(payloads: DataFrame) -> DataFrame:
    """Return one row per search payload and zero-based result position.

    For pages not parsed as JSON, item IDs are paired with shop IDs or names by position.
    ``counts_differ`` flags pages where the two lists have different lengths.
    """
    return _explode_listings(payloads).distinct()


def get_first_listings(
    payloads: DataFrame, max_results: int = PRODUCTS_PER_SEARCH
) -> DataFrame:
    """Return each product's first listing within the top ``max_results`` of any search.

    Accepts raw payloads or payloads already parsed into a ``results`` column.
    """
    top_listings = (
        _explode_listings(payloads)
        .filter((F.col("pos") < max_results) & F.col("item_id").isNotNull())
        .drop("shop_id", "counts_differ")
    )
    return first_per_key(top_listings, PRODUCT_KEY, ["payload_id", "pos"])


def parse_search_response() -> Column:
    """Parse the body of a Shopee JSON search response, returning null if it is malformed."""
    return parse_json_object(F.col("body"), _SHOPEE_SEARCH_SCHEMA)


def extract_search_results(document: Column) -> Column:
    """Extract results from any search payload format; only Shopee JSON uses ``document``."""
    return (
        F.when(
            is_captured_from(SHOPEE, SEARCH_JSON), _parse_shopee_json_results(document)
        )
        .when(is_captured_from(SHOPEE, SEARCH_HTML), _parse_shopee_html_results())
        .when(is_captured_from(LAZADA, *SEARCHES), _parse_lazada_results())
    )


def _explode_listings(payloads: DataFrame) -> DataFrame:
    """Parse and explode all search formats in one scan, without shuffling the large bodies."""
    results = (
        "results"
        if "results" in payloads.columns
        else extract_search_results(parse_search_response())
    )
    search_cols = ["payload_id", "platform", "brand", "fetched_at"]
    return (
        payloads.filter(F.col("kind").isin(*SEARCHES))
        .select(*search_cols, F.posexplode(results).alias("pos", "result"))
        .select(*search_cols, "pos", "result.*")
    )


def _parse_shopee_json_results(parsed: Column) -> Column:
    def get_items(document: Column) -> Column:
        nested_items = document["data"]["items"]
        return F.when(F.size(nested_items) > 0, nested_items).otherwise(
            document["items"]
        )

    def build_result(element: Column) -> Column:
        item = F.coalesce(element["item_basic"], element.dropFields("item_basic"))
        return _build_result_struct(
            item["itemid"], item["shopid"], item["name"], F.lit(False)
        )

    return F.transform(evaluate_once(parsed, get_items), build_result)


def _parse_shopee_html_results() -> Column:
    def build_result(item_id: Column, shop_id: Column, counts_differ: Column) -> Column:
        name = F.concat("brand", F.lit(" Product "), item_id)
        return _build_result_struct(item_id, shop_id, name, counts_differ)

    return _zip_regex_matches(
        SHOPEE_ITEM_ID_PATTERN, SHOPEE_SHOP_ID_PATTERN, build_result
    )


def _parse_lazada_results() -> Column:
    def build_result(item_id: Column, name: Column, counts_differ: Column) -> Column:
        return _build_result_struct(
            item_id, F.lit(None).cast("string"), name, counts_differ
        )

    return _zip_regex_matches(LAZADA_ITEM_ID_PATTERN, LAZADA_NAME_PATTERN, build_result)


def _zip_regex_matches(
    first_pattern: str, second_pattern: str, build_result: Callable[..., Column]
) -> Column:
    """Zip two patterns' matches in the body with ``build_result``, up to the shorter length."""

    def zip_matches(matches: Column) -> Column:
        first = matches["first"]
        second = matches["second"]
        counts_differ = F.size(first) != F.size(second)
        pairs = F.zip_with(
            first, second, lambda x, y: build_result(x, y, counts_differ)
        )
        return F.slice(pairs, 1, F.least(F.size(first), F.size(second)))

    matches = F.struct(
        F.regexp_extract_all("body", F.lit(first_pattern)).alias("first"),
        F.regexp_extract_all("body", F.lit(second_pattern)).alias("second"),
    )
    return evaluate_once(matches, zip_matches)


def _build_result_struct(
    item_id: Column, shop_id: Column, name: Column, counts_differ: Column
) -> Column:
    return F.struct(
        item_id.alias("item_id"),
        shop_id.alias("shop_id"),
        name.alias("product_name"),
        counts_differ.alias("counts_differ"),
    )
