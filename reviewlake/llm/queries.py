"""Predefined corpus queries. Each applies one operator to a table and summarizes the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import bpe, chat, quality, secret_scan
from reviewlake.llm.corpus import (
    default_tokenizer,
    in_fold,
    is_label_held_out,
    read_table,
    read_training_labels,
)
from reviewlake.llm.decontamination import mark_contamination
from reviewlake.llm.digests import digest_segments
from reviewlake.llm.language import fit_languages, identify_languages
from reviewlake.llm.license_templates import PHRASE
from reviewlake.llm.licenses import scan_licenses
from reviewlake.llm.minhash import MinHash
from reviewlake.llm.near_duplicates import find_near_duplicate_groups
from reviewlake.llm.repeats import remove_repeats
from reviewlake.llm.spans import TEXT, attach_arrays
from reviewlake.llm.toxicity import fit_toxicity, score_toxicity
from reviewlake.sources.scans import repartition_small_scan


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` 25% of labels from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    ).select(
        "doc_id",
        is_label_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        F.col("is_toxic").cast("int").alias("predicted"),
    )


def digest_conversations(
    turns: DataFrame, template: chat.ChatTemplate = chat.INSTRUCT_TEMPLATE
) -> DataFrame:
    """Format ``turns``, parse the output back, and compute digests for each conversation."""
    formatted = F.col("formatted")
    parsed_df = chat.format_conversations(turns, template).withColumns(
        {
            "turns": template.read_turns(formatted),
            "loss": F.concat_ws(
                "", template.read_spans(formatted, F.col("loss_spans"))
            ),
        }
    )
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    segments = parsed_df.select(
        "conv_id",
        "segment",
        "n_segments",
        _count(F.col("turns")).alias("n_turns"),
        F.concat_ws("", lines).alias("turns"),
        F.length("loss").cast("long").alias("loss_chars"),
        "loss",
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    digest_cols = {"turns": "turns_sha256", "loss": "loss_sha256"}
    return digest_segments(segments, "conv_id", list(digest_cols)).withColumnsRenamed(
        digest_cols
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions of its licence phrase matches."""
    matches = F.col("license_matches")
    phrases = F.filter(matches, lambda match: match["kind"] == PHRASE)

    def format_labels(match_array: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(match_array["label"])), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _count(phrases).alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.col("license_share").alias("score"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document statistics."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        _count(F.col("removed_spans")).alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and verdicts under the minimal and standard policies."""
    return quality.apply_policy(_build_document_metrics(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.MINIMAL_POLICY.keeps(F.col("failure_bits"))).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's failure count and the effect of removing it from the standard policy."""
    return quality.compute_rule_ablations(_build_document_metrics(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's generic credential matches, all live matches and their verdicts."""
    docs = read_table(spark, data_dir, "documents")
    kinds = [detector.kind for detector in secret_scan.DETECTORS]
    generic_kinds = [detector.kind for detector in secret_scan.GENERIC]
    rank = F.array_position(F.lit(kinds), F.col("kind")).alias("rank")
    sorted_spans = F.sort_array(
        F.collect_set(F.struct("start", rank, "kind", "end", "verdict"))
    )
    findings_df = (
        secret_scan.find_secrets(repartition_small_scan(docs))
        .filter(
            F.col("kind").isin(generic_kinds) | (F.col("verdict") == secret_scan.LIVE)
        )
        .groupBy(*TEXT)
        .agg(sorted_spans.alias("found"))
    )

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("found", lambda span: span[field].isin(*values))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return attach_arrays(docs, findings_df, "found", "doc_id", "text").select(
        "doc_id",
        *[
            _count(filter_spans("kind", kind)).alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        F.sha2(format_spans(filter_spans("kind", *generic_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("found")).alias("spans"),
        _count(filter_spans("verdict", secret_scan.LIVE)).alias("n_live"),
        _count(filter_spans("verdict", secret_scan.EXAMPLE)).alias("n_examples"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = bpe.encode_texts(
        read_table(spark, data_dir, "documents"), default_tokenizer()
    )
    return bpe.decode_tokens(encoded, default_tokenizer()).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word 13-gram overlap with the benchmark and the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 80% similarity of 4-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` 20% from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    return identify_languages(docs, fit_languages(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def _build_document_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.build_quality_metrics(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    )


def _count(values: Column) -> Column:
    return F.size(values).cast("long")
