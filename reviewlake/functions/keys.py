"""Hash keys for reviews and products."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The null placeholder and column order must match the existing warehouse keys.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
REVIEW_KEY_COLUMNS = ("platform", "item_id", "reviewer_name", "review_time")
PRODUCT_KEY_COLUMNS = ("item_id", "platform")


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hash of the columns, cast to strings and joined by ``-``."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_PLACEHOLDER))
        for name in columns
    ]
    return F.md5(F.concat_ws("-", *parts))


def review_key() -> Column:
    """Return the warehouse surrogate key for a review."""
    return surrogate_key(*REVIEW_KEY_COLUMNS)


def product_key() -> Column:
    """Return the warehouse surrogate key for a product."""
    return surrogate_key(*PRODUCT_KEY_COLUMNS)


def load_key(*columns: str) -> Column:
    """Return the legacy key. It omits delimiters and nulls, so different reviews can collide."""
    return F.md5(F.concat_ws("", *[F.col(name).cast("string") for name in columns]))
