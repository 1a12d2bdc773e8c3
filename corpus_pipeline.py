"""Corpus pipeline: filter toxic, duplicate and contaminated documents, redact secrets, tokenize.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
dataset folder supplies ``documents``, ``labels`` and ``benchmark``.

Null or empty text passes all stages and produces no tokens. The second stage deduplicates rows
that share an id, and never treats a row with a null id as a duplicate. Columns other than
``doc_id``, ``text``, ``source`` and ``n_chars`` pass through unchanged, regardless of their names.
"""

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.bpe import encode_texts
from reviewlake.llm.corpus import default_tokenizer, read_table, read_training_labels
from reviewlake.llm.decontamination import mark_contamination
from reviewlake.llm.near_duplicates import drop_near_duplicates
from reviewlake.llm.secret_scan import EXAMPLE, find_secrets, redact_secrets
from reviewlake.llm.stages import Stage, run_stages
from reviewlake.llm.toxicity import fit_toxicity, score_toxicity
from reviewlake.session import scratch_folder

_USED_COLUMNS = ("doc_id", "text", "source", "n_chars")


def _preserve_input_columns(stage: Stage) -> Stage:
    """Wrap a stage to return its input columns, aliasing unused ones to avoid name collisions."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aliases = [
            c if c in _USED_COLUMNS else f"_carried_{i}"
            for i, c in enumerate(docs.columns)
        ]
        return (
            stage(spark, docs.toDF(*aliases), sf_dir)
            .select(aliases)
            .toDF(*docs.columns)
        )

    return wrapper


@_preserve_input_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop documents scored as toxic."""
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir))
    return score_toxicity(docs, model).filter(~F.col("is_toxic"))


@_preserve_input_columns
def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


@_preserve_input_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark n-grams cover at least 5% of the words."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return mark_contamination(docs, benchmark).filter(~F.col("contaminated"))


@_preserve_input_columns
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials except widely copied examples, and adjust ``n_chars`` to match."""
    secrets = find_secrets(docs).filter(F.col("verdict") != EXAMPLE)
    masked = redact_secrets(docs.withColumn("length", F.length("text")), secrets)
    length_delta = F.coalesce(F.length("text") - F.col("length"), F.lit(0))
    return masked.withColumn("n_chars", F.col("n_chars") + length_delta)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens`` and packed ``token_ids``."""
    return encode_texts(docs, default_tokenizer()).select(
        "doc_id", "n_tokens", "token_ids"
    )


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``, writing intermediate results as Parquet.

    Stage outputs go to shared scratch space by default. If ``stage_dir`` is set, they are persisted
    there instead, and an interrupted run resumes after its last completed stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    return run_stages(
        STAGES, docs, sf_dir, stage_dir or scratch_folder(spark, "stages")
    )
