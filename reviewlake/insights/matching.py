"""Entity resolution: match listings that refer to the same product."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.text import WORD_OR_NUMBER, fold, words
from reviewlake.operators.components import connected_components
from reviewlake.operators.joins import salted_join
from reviewlake.operators.similarity import find_best_matches
from reviewlake.schemas import LAZADA, PLATFORMS, PRODUCT_KEY, SHOPEE
from reviewlake.session import checkpoint
from reviewlake.warehouse.figures import (
    mean_rating,
    filter_with_product_key,
    aggregate_by_product,
    compute_product_review_metrics,
)

MIN_TITLE_SIMILARITY = Fraction(3, 4)


def find_cross_platform_matches(
    reviews: DataFrame, threshold: Fraction = MIN_TITLE_SIMILARITY
) -> DataFrame:
    """Match each Lazada product to the Shopee product with the highest title token similarity."""
    platform_reviews = reviews.filter(F.col("platform").isin(*PLATFORMS))
    tokens = F.sort_array(
        F.array_distinct(words(fold(F.col("product_name")), WORD_OR_NUMBER))
    )
    products = checkpoint(
        aggregate_by_product(
            compute_product_review_metrics(platform_reviews, "product_name"),
            "product_name",
        ).select(
            "platform",
            F.struct("item_id", mean_rating().alias("avg_rating")).alias("id"),
            tokens.alias("tokens"),
        )
    )
    lazada_products, shopee_products = (
        products.filter(F.col("platform") == name) for name in (LAZADA, SHOPEE)
    )
    return find_best_matches(lazada_products, shopee_products, threshold).select(
        F.col("id.item_id").alias("lazada_item_id"),
        F.col("match_id.item_id").alias("shopee_item_id"),
        "similarity",
        F.col("id.avg_rating").alias("lazada_avg_rating"),
        F.col("match_id.avg_rating").alias("shopee_avg_rating"),
    )


def group_product_families(reviews: DataFrame) -> DataFrame:
    """Group products into families using connected components over shared titles."""
    titles = checkpoint(
        filter_with_product_key(reviews)
        .groupBy(*PRODUCT_KEY, "product_name")
        .count()
        .select(
            F.struct(*PRODUCT_KEY).alias("node"),
            fold(F.col("product_name")).alias("title"),
            "count",
        )
    )
    # Link products that share a title to one hub node to avoid all-pairs edges.
    non_empty_titles = titles.filter(F.col("title") != "")
    hubs = non_empty_titles.groupBy("title").agg(F.min("node").alias("hub"))
    edges = salted_join(non_empty_titles, hubs, ["title"], spread_by=["node"])
    components = connected_components(edges.selectExpr("node AS a", "hub AS b"))

    members = checkpoint(
        titles.groupBy("node")
        .agg(F.sum("count").alias("reviews"))
        .join(components, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    family_totals = members.groupBy("root").agg(
        F.count("*").alias("family_size"), F.sum("reviews").alias("family_reviews")
    )
    return salted_join(members, family_totals, ["root"], spread_by=["node"]).select(
        "node.platform",
        "node.item_id",
        F.col("root.platform").alias("family_platform"),
        F.col("root.item_id").alias("family_item_id"),
        "family_size",
        "family_reviews",
    )
