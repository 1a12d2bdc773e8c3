"""Entry points for running business analytics queries on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from reviewlake.dataset import read_raw, read_table, read_valid_reviews
from reviewlake.insights import (
    brands,
    complaints,
    delivery,
    estimates,
    matching,
    pricing,
    products,
    trends,
)
from reviewlake.session import scratch_folder
from reviewlake.sources.tables import LakeTable


def brand_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's share of voice and sentiment per platform."""
    return brands.share_of_voice(read_valid_reviews(spark, data_dir))


def brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly brand performance mart."""
    return brands.monthly_performance(read_valid_reviews(spark, data_dir))


def infer_product_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's brand, inferring it from the title when missing."""
    target_brands = read_table(spark, data_dir, "target_brands")
    return brands.infer_brands(read_valid_reviews(spark, data_dir), target_brands)


def brand_platform_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment gap between the two platforms per brand and month."""
    target_brands = read_table(spark, data_dir, "target_brands")
    return brands.compare_platform_sentiment(
        read_valid_reviews(spark, data_dir), target_brands
    )


def platform_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily review volume and sentiment per platform."""
    return trends.aggregate_daily_by_platform(read_valid_reviews(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly trend mart."""
    return trends.aggregate_monthly_by_platform(read_valid_reviews(spark, data_dir))


def sentiment_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates when a product's 7-day sentiment is well below its prior 28-day baseline."""
    return trends.detect_sentiment_drops(read_valid_reviews(spark, data_dir))


def product_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each platform's products by share of positive reviews."""
    return products.rank_products(read_valid_reviews(spark, data_dir))


def top_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten formulas with the highest share of positive reviews."""
    return products.get_top_formulas(read_valid_reviews(spark, data_dir))


def rating_polarization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's rating distribution and polarization score."""
    return products.polarization(read_valid_reviews(spark, data_dir))


def product_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's title history with validity intervals."""
    return products.build_name_history(read_valid_reviews(spark, data_dir))


def match_products_across_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match Lazada products to Shopee products by title similarity, with both mean ratings."""
    return matching.find_cross_platform_matches(read_valid_reviews(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings connected by shared titles into product families."""
    return matching.group_product_families(read_valid_reviews(spark, data_dir))


def promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's ratings and prices on and off flash sale."""
    return pricing.flash_sale_effect(read_valid_reviews(spark, data_dir))


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings in the two weeks before and after each price change."""
    return pricing.price_changes(read_valid_reviews(spark, data_dir))


def delivery_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review sentiment by delivery time."""
    return delivery.summarize_by_delivery_time(read_valid_reviews(spark, data_dir))


def delivery_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product ratings excluding delivery complaints."""
    keywords = read_table(spark, data_dir, "topic_keywords")
    return delivery.compute_delivery_adjusted_ratings(
        read_valid_reviews(spark, data_dir), keywords
    )


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each brand's negative reviews by complaint topic."""
    keywords = read_table(spark, data_dir, "topic_keywords")
    return complaints.topic_breakdown(read_valid_reviews(spark, data_dir), keywords)


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinctive terms in each brand's negative reviews, as candidate alert keywords."""
    return complaints.find_distinctive_negative_terms(
        read_valid_reviews(spark, data_dir)
    )


def counterfeit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in counterfeit reports per product."""
    return complaints.detect_counterfeit_spikes(read_valid_reviews(spark, data_dir))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per brand and month, then estimate distinct reviewers from the sketches."""
    sketch_table = LakeTable(
        spark, scratch_folder(spark, "sketches"), estimates.REVIEWER_SKETCH_SCHEMA
    )
    sketch_table.append(
        estimates.build_reviewer_sketches(read_valid_reviews(spark, data_dir))
    )
    return estimates.estimate_distinct_reviewers(sketch_table.read())


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion delays, which determine how long marts must accept late-arriving data."""
    return estimates.estimate_arrival_delays(read_raw(spark, data_dir))


def approx_most_complained_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 1% of a platform's monthly negative reviews."""
    return estimates.find_complaint_heavy_hitters(read_valid_reviews(spark, data_dir))
