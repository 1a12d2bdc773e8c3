"""Product ratings adjusted for reviewer bias and small sample sizes.

The model is ``rating = global mean + product effect + reviewer bias``, fitted by alternating
least squares. Each estimate is shrunk towards zero by a pseudo-count of average ratings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.collection.fetches import ANONYMOUS
from reviewlake.operators.grouping import sum_columns
from reviewlake.operators.joins import Salting
from reviewlake.schemas import PRODUCT_KEY
from reviewlake.session import materialize, task_count
from reviewlake.warehouse.figures import mean_rating, filter_with_product_key

_REVIEWER_KEY = ("reviewer_name", "platform")
_PAIRS_PER_TASK = 1_000_000
_PASSES_PER_LINEAGE_CUT = 3


def compute_adjusted_ratings(
    reviews: DataFrame, iterations: int = 10, shrinkage: float = 5
) -> DataFrame:
    """Compute each product's raw and adjusted mean rating.

    Reviewers with anonymous or masked names are assigned zero bias.
    """
    name = F.col("reviewer_name")
    identified_name = F.when(~name.isin("", ANONYMOUS) & ~name.contains("*"), name)
    pairs = materialize(
        filter_with_product_key(reviews)
        .groupBy(*PRODUCT_KEY, identified_name.alias("reviewer_name"))
        .agg(F.count("*").alias("total_reviews"), F.sum("rating").alias("rating_sum"))
    )
    sum_exprs = sum_columns("total_reviews", "rating_sum")
    global_totals = pairs.agg(F.count("*").alias("size"), *sum_exprs)
    num_pairs, global_mean = global_totals.select(
        "size", F.zeroifnull(mean_rating())
    ).first()
    num_partitions = task_count(pairs.sparkSession, num_pairs, _PAIRS_PER_TASK)

    def estimate_offset(fixed_offset: Column) -> Column:
        residual = F.col("rating_sum") - F.col("total_reviews") * (
            global_mean + fixed_offset
        )
        return (F.sum(residual) / (F.sum("total_reviews") + shrinkage)).alias("offset")

    offset = estimate_offset(F.zeroifnull("offset"))
    product_effects = pairs.groupBy(*PRODUCT_KEY).agg(
        estimate_offset(F.lit(0)), *sum_exprs
    )
    with (
        _Arranged(pairs, PRODUCT_KEY, num_partitions) as by_product,
        _Arranged(pairs, _REVIEWER_KEY, num_partitions) as by_reviewer,
    ):
        for remaining in reversed(range(iterations - 1)):
            reviewer_biases = (
                by_product.with_offsets(product_effects)
                .groupBy(*_REVIEWER_KEY)
                .agg(offset)
            )
            product_effects = (
                by_reviewer.with_offsets(reviewer_biases)
                .groupBy(*PRODUCT_KEY)
                .agg(offset, *sum_exprs)
            )
            if remaining % _PASSES_PER_LINEAGE_CUT == 0:
                product_effects = materialize(product_effects)
    return product_effects.select(
        "platform",
        "item_id",
        "total_reviews",
        mean_rating().alias("avg_rating"),
        (global_mean + F.col("offset")).alias("adjusted_rating"),
    )


class _Arranged:
    """Context manager that caches product-reviewer pairs, salted, partitioned and sorted by key.

    Each iteration's join then only needs to shuffle the offsets.
    """

    def __init__(self, pairs: DataFrame, key: tuple[str, ...], num_partitions: int):
        self.key = key
        self.salting = Salting.measure(pairs, key)
        self.pairs = (
            self.salting.salt(pairs, spread_by=["item_id", "reviewer_name"])
            .repartition(num_partitions, *self.salting.columns)
            .sortWithinPartitions(self.salting.columns)
        )

    def __enter__(self) -> "_Arranged":
        self.pairs.persist().count()
        return self

    def __exit__(self, *_) -> None:
        self.pairs.unpersist()

    def with_offsets(self, estimates: DataFrame) -> DataFrame:
        offsets = self.salting.copy(estimates.select(*self.key, "offset"))
        return self.pairs.join(offsets, self.salting.columns, "left")
