"""Cluster near-duplicate documents using MinHash LSH buckets and star-shaped candidate edges.

Documents with identical shingle sets are collapsed into one *node*. Bucket members are compared
only with the bucket's hub node, so a bucket of any size yields at most one pair per member.

This can miss members that are similar to each other but not to the hub. Buckets that still span
several components are therefore resolved exactly: their members are re-bucketed by their rarest
shingles (prefix filtering; Xiao et al., "Efficient similarity joins for near duplicate detection",
2008) and compared with further hubs until no components can be merged.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.blocks import annotate
from reviewlake.llm.minhash import SKETCH_FIELDS, MinHash
from reviewlake.operators.components import connected_components
from reviewlake.operators.joins import Salting, prune_to_keys, salted_join
from reviewlake.session import materialize, unique_name

# Hubs per (bucket, leading) in later passes. Spark applies limits up to 1,000 before the shuffle.
_FIRST_HUBS, _HUB_GROWTH, _MOST_HUBS = 3, 8, 1000


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    min_percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents are linked if their full shingle sets have a Jaccard similarity of at least
    ``min_percent``. Each group is a connected component, and ``component_id`` is its minimum id.
    Words are split on ASCII whitespace, and ASCII letters are lowercased.

    Texts that are null or have no words are never linked. Rows with a null id are never linked and
    are always kept. Duplicate rows get identical results, and different texts with the same id may
    be treated as one document. Other input columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    annotated = annotate(texts, F.col("text"), SKETCH_FIELDS, minhash.sketch)
    sketches = materialize(annotated.drop("text"))
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    nodes = materialize(
        sketches.filter(is_linkable)
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets"))
    )
    roots = _cluster_similar_nodes(nodes, texts, minhash, min_percent)

    groups = _with_root(nodes, roots).select("set_digest", "root")
    members = sketches.drop("buckets")
    joined = salted_join(members, groups, ["set_digest"], "left", spread_by=["doc_id"])
    component_id = F.when(is_linkable, F.col("root")).otherwise(F.col("doc_id"))
    is_kept = component_id.eqNullSafe(F.col("doc_id")).alias("kept")
    return joined.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    min_percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each group, plus all rows with a null id.

    All columns are preserved. If several rows share a kept id, only the first by text is retained.
    """
    groups = find_near_duplicate_groups(
        docs, minhash, min_percent=min_percent, id_col=id_col, text_col=text_col
    )
    canonical_ids = groups.filter("kept").select(F.col("doc_id").alias(id_col))
    rank_col = f"_{unique_name()}"
    id_window = Window.partitionBy(id_col).orderBy(text_col)
    unique_docs = (
        docs.withColumn(rank_col, F.row_number().over(id_window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    canonical_docs = unique_docs.join(canonical_ids, id_col, "left_semi")
    return docs.filter(F.col(id_col).isNull()).unionByName(canonical_docs)


def _cluster_similar_nodes(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash, min_percent: int
) -> DataFrame:
    """Return the component ``root`` of every ``node`` transitively linked to a smaller node."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    salting = Salting.measure(members, ["bucket"])
    hubs = members.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    candidates = materialize(
        salting.join(members, hubs.filter("size > 1"), spread_by=["node"])
    )
    shingle_sets = _build_shingle_sets(
        texts, materialize(candidates.select("node").distinct()), minhash
    )

    # Near-duplicates share many large buckets, so the first pass needs only one such hub per node.
    hub_pairs = candidates.filter("node <> hub")
    large_buckets = candidates.filter("size > 2")
    min_hub_pairs = (
        hub_pairs.filter("size > 2").groupBy("node").agg(F.min("hub").alias("hub"))
    )
    candidate_pairs = (
        hub_pairs.filter("size = 2").select("node", "hub").union(min_hub_pairs)
    )
    roots = connected_components(
        _verify_candidate_pairs(candidate_pairs, shingle_sets, min_percent)
    )

    with_roots = _with_root(large_buckets, roots)
    bucket_flags = with_roots.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("mixed")
    )
    unresolved = salting.join(
        large_buckets, bucket_flags.filter("mixed"), "left_semi", spread_by=["node"]
    )
    unresolved_sets = materialize(
        shingle_sets.join(unresolved.select("node").distinct(), "node", "left_semi")
    )
    return _resolve_bucket_links(
        _build_prefix_buckets(unresolved_sets, min_percent),
        unresolved_sets,
        roots,
        min_percent,
    )


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute full ``shingles`` only for documents that share a bucket, as most never need them."""
    pruned_texts = prune_to_keys(
        texts.withColumnRenamed("doc_id", "node"), nodes, ["node"]
    )
    candidate_texts = pruned_texts.join(nodes, "node", "left_semi").distinct()
    shingle_sets = annotate(
        candidate_texts, F.col("text"), "shingles array<long>", minhash.shingle_lists
    )
    return materialize(
        shingle_sets.select("node", F.size("shingles").alias("n_shingles"), "shingles")
    )


def _verify_candidate_pairs(
    candidates: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return edges ``(a, b)`` for ``(node, hub)`` pairs that meet the exact Jaccard threshold."""
    pairs = materialize(candidates.select("node", "hub").distinct())
    hub_sets = shingle_sets.toDF("hub", "n_hub_shingles", "hub_shingles")
    salting = Salting.measure(pairs, ["hub"])
    joined = salting.join(
        pairs.join(shingle_sets, "node"), hub_sets, spread_by=["node"]
    )
    overlap = F.size(F.array_intersect("shingles", "hub_shingles")).cast("long")
    total_size = F.col("n_shingles").cast("long") + F.col("n_hub_shingles")
    verified = joined.filter((100 + min_percent) * overlap >= min_percent * total_size)
    return materialize(verified.select("node", "hub").toDF("a", "b"))


def _build_prefix_buckets(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Assign each ``node`` a ``bucket`` per shingle that could be the rarest it shares with a match.

    Any other shared shingles must be more frequent, which bounds the matching set's size by
    ``reach``. Boilerplate shingles are frequent, so they fall outside the prefix of a text with
    enough original content.
    """
    postings = shingle_sets.select(
        "node", "n_shingles", F.explode("shingles").alias("bucket")
    )
    doc_frequencies = postings.groupBy("bucket").count().filter("count > 1")
    frequency_window = Window.partitionBy("node", "n_shingles").orderBy(
        F.desc("count"), "bucket"
    )
    overlap = F.col("overlap").cast("long")
    size = F.col("n_shingles").cast("long")
    max_match_size = F.floor((100 + min_percent) * overlap / min_percent) - size
    return materialize(
        salted_join(postings, doc_frequencies, ["bucket"], spread_by=["node"])
        .withColumn("overlap", F.row_number().over(frequency_window))
        .filter(100 * overlap >= min_percent * size)
        .select("bucket", "node", "n_shingles", max_match_size.alias("reach"))
    )


def _resolve_bucket_links(
    pending: DataFrame, shingle_sets: DataFrame, roots: DataFrame, min_percent: int
) -> DataFrame:
    """Update ``roots`` with all links within each bucket, checking a batch of hubs per iteration."""
    salting = Salting.measure(pending, ["bucket"])
    n_hubs = _FIRST_HUBS
    while not (
        members := _filter_reachable_members(_with_root(pending, roots), salting)
    ).isEmpty():
        reach_window = Window.partitionBy("bucket", "leading").orderBy(
            F.desc("reach"), "node"
        )
        ranked = members.withColumn("place", F.row_number().over(reach_window))
        hub = F.struct("node", "root", "n_shingles", "reach").alias("hub")
        hubs = ranked.filter(F.col("place") <= n_hubs)
        candidates = salting.join(
            members, hubs.select("bucket", hub), spread_by=["node"]
        ).filter(
            "root <> hub.root AND n_shingles <= hub.reach AND hub.n_shingles <= reach"
        )
        edges = _verify_candidate_pairs(
            candidates.withColumn("hub", F.col("hub.node")), shingle_sets, min_percent
        )
        if not edges.isEmpty():
            roots = connected_components(edges.union(roots))
        pending = members.join(
            hubs, ["bucket", "node", "n_shingles"], "left_anti"
        ).drop("root")
        n_hubs = min(n_hubs * _HUB_GROWTH, _MOST_HUBS)
    return roots


def _filter_reachable_members(members: DataFrame, salting: Salting) -> DataFrame:
    """Keep members whose set size is within the ``reach`` of another component in their bucket.

    ``leading`` flags members of the component with the largest ``reach``.
    """
    rank = F.row_number().over(
        Window.partitionBy("bucket").orderBy(F.desc("reach"), "root")
    )
    top_two_components = (
        members.groupBy("bucket", "root")
        .agg(F.max("reach").alias("reach"))
        .withColumn("place", rank)
        .filter("place <= 2")
        .groupBy("bucket")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "root", "reach"))).alias(
                "best"
            )
        )
        .filter(F.size("best") == 2)
    )
    return materialize(
        salting.join(members, top_two_components, spread_by=["node"])
        .withColumn("leading", F.expr("root = best[0].root"))
        .filter("n_shingles <= best[int(leading)].reach")
        .drop("best")
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
