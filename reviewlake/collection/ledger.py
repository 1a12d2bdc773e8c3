"""Track fetch checkpoints so that recently fetched products are skipped."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.collection.listings import get_first_listings
from reviewlake.functions.times import interval
from reviewlake.operators.grouping import first_per_key
from reviewlake.operators.joins import Salting
from reviewlake.operators.merging import INSERTED, UNCHANGED, UPDATED
from reviewlake.schemas import PRODUCT_KEY

FETCH_TTL = timedelta(hours=23)


def is_due(now: Column, last_fetched_at: Column, ttl: timedelta = FETCH_TTL) -> Column:
    """Return whether a product was never fetched or was last fetched at least ``ttl`` ago."""
    return last_fetched_at.isNull() | (last_fetched_at <= now - interval(ttl))


def get_due_products(
    payloads: DataFrame, ledger: DataFrame, ttl: timedelta = FETCH_TTL
) -> DataFrame:
    """Return the top search results that were due when listed, without replacing skipped ones."""
    due = is_due(F.col("fetched_at"), F.col("last_fetched_at"), ttl)
    return _join_listings_to_ledger(payloads, ledger).filter(due)


def get_due_fetches(
    parsed: DataFrame, ledger: DataFrame, ttl: timedelta = FETCH_TTL
) -> DataFrame:
    """Join each listed product to its first due, non-empty fetch in the parsed payloads."""
    products = _join_listings_to_ledger(parsed, ledger).drop(
        "payload_id", "pos", "fetched_at"
    )
    non_empty = parsed.filter(F.col("item_id").isNotNull() & (F.size("reviews") > 0))
    fetches = non_empty.select("payload_id", *PRODUCT_KEY, "fetched_at", "reviews")
    due_fetches = (
        Salting.measure(fetches, PRODUCT_KEY)
        .join(fetches, products, spread_by=["payload_id"])
        .filter(is_due(F.col("fetched_at"), F.col("last_fetched_at"), ttl))
    )
    return first_per_key(
        due_fetches.drop("last_fetched_at"), PRODUCT_KEY, ["payload_id"]
    )


def merge_ledger(ledger: DataFrame, fetches: DataFrame) -> DataFrame:
    """Upsert each product's latest fetch time into the ledger and record the merge ``action``."""
    target = ledger.select(*PRODUCT_KEY, F.col("fetched_at").alias("old"))
    source = fetches.dropna(subset="item_id").select(
        *PRODUCT_KEY, F.col("fetched_at").alias("new")
    )
    old_ts, new_ts = F.max("old"), F.max("new")
    action = (
        F.when(old_ts.isNull(), INSERTED)
        .when(new_ts > old_ts, UPDATED)
        .otherwise(UNCHANGED)
    )
    return (
        target.unionByName(source, allowMissingColumns=True)
        .groupBy(*PRODUCT_KEY)
        .agg(F.greatest(old_ts, new_ts).alias("fetched_at"), action.alias("action"))
    )


def _join_listings_to_ledger(payloads: DataFrame, ledger: DataFrame) -> DataFrame:
    last_fetches = ledger.groupBy(*PRODUCT_KEY).agg(
        F.max("fetched_at").alias("last_fetched_at")
    )
    return get_first_listings(payloads).join(last_fetches, list(PRODUCT_KEY), "left")
