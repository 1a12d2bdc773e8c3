"""Logistic regression of negative sentiment on delivery time and flash sale status.

A single scan aggregates reviews into counts per delivery time and sale flag, which are sufficient
statistics for the fit. Newton's method is used instead of Spark ML, whose solvers lose precision
or stall on outliers such as a malformed delivery time of millions of days.
"""

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.numbers import delivery_days
from reviewlake.insights.pricing import ON_SALE, REGULAR
from reviewlake.schemas import LABELS, NEGATIVE
from reviewlake.session import checkpoint

log = logging.getLogger(__name__)

TERMS = ("intercept", "delivery_days", "flash_sale")

_TOLERANCE = 1e-10


def fit_negative_odds(reviews: DataFrame, max_iter: int = 100) -> DataFrame:
    """Fit an unregularized logistic regression and return each term's coefficient and odds ratio.

    If it does not converge within ``max_iter`` iterations, log a warning and return the last fit.
    """
    is_valid = F.col("sentiment_label").isin(*LABELS) & F.col("flash_sale").isin(
        ON_SALE, REGULAR
    )
    grouped_counts = checkpoint(
        reviews.filter(is_valid)
        .groupBy(
            delivery_days(F.col("time_delivery")).alias("delivery_days"),
            (F.col("flash_sale") == ON_SALE).cast("int").alias("flash_sale"),
        )
        .agg(
            F.lit(1).alias("intercept"),
            F.count("*").alias("reviews"),
            F.count_if(F.col("sentiment_label") == NEGATIVE).alias("negative"),
        )
    ).dropna()
    coefficients = [
        F.struct(F.lit(term).alias("term"), F.lit(float(value)).alias("coefficient"))
        for term, value in zip(TERMS, _fit(grouped_counts, max_iter))
    ]
    return (
        grouped_counts.agg(
            F.coalesce(F.sum("reviews"), F.lit(0)).alias("training_rows")
        )
        .select(F.inline(F.array(*coefficients)), "training_rows")
        .select(
            "term",
            "coefficient",
            F.exp("coefficient").alias("odds_ratio"),
            "training_rows",
        )
    )


def _fit(grouped_counts: DataFrame, max_iter: int) -> np.ndarray:
    """Maximize the log-likelihood using Newton's method with step halving."""
    weights = np.zeros(len(TERMS))
    step = np.zeros(len(TERMS))
    best_log_likelihood = -np.inf
    for _ in range(max_iter):
        log_likelihood, gradient, neg_hessian = _evaluate_log_likelihood(
            grouped_counts, weights + step
        )
        if log_likelihood < best_log_likelihood - _TOLERANCE * abs(best_log_likelihood):
            step /= 2
            continue
        weights = weights + step
        best_log_likelihood = log_likelihood
        scale = np.sqrt(np.where(np.diag(neg_hessian) > 0, np.diag(neg_hessian), 1))
        step = (
            np.linalg.lstsq(neg_hessian / np.outer(scale, scale), gradient / scale)[0]
            / scale
        )
        if np.abs(step).max() < _TOLERANCE or gradient @ step < _TOLERANCE**2:
            return weights + step
    log.warning("The regression has not converged after %d steps", max_iter)
    return weights


def _evaluate_log_likelihood(
    grouped_counts: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log-likelihood, its gradient and its negated Hessian in one aggregation."""
    logit_sql = " + ".join(
        f"{term} * {weight:.17e}" for term, weight in zip(TERMS, weights)
    )
    scored = grouped_counts.selectExpr("*", f"{logit_sql} AS logit").selectExpr(
        "*", "1 / (1 + exp(-logit)) AS p", "1 / (1 + exp(logit)) AS q"
    )
    totals = scored.selectExpr(
        "sum(negative * least(logit, 0) - (reviews - negative) * greatest(logit, 0)"
        " - reviews * log1p(exp(-abs(logit))))",
        *[f"sum((negative * q - (reviews - negative) * p) * {term})" for term in TERMS],
        *[
            f"sum(reviews * p * q * {term_i} * {term_j})"
            for term_i in TERMS
            for term_j in TERMS
        ],
    ).first()
    log_likelihood, *derivatives = (total or 0.0 for total in totals)
    num_terms = len(TERMS)
    return (
        log_likelihood,
        np.array(derivatives[:num_terms]),
        np.reshape(derivatives[num_terms:], (num_terms, num_terms)),
    )
