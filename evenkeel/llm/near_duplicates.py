"""Near-duplicate detection using an exact Jaccard similarity self-join on word n-grams.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no further cost.
2. Assign each node to candidate buckets by its rarest shingles. Most nodes have no candidates.
3. Self-join each bucket with a prefix tree. Split oversized buckets into blocks and join each block to the first.
4. This connects most of a large group, so only the remaining members need comparing with all the others.
5. Emit a spanning forest from each task instead of all matching pairs, and merge the forests in Spark.
"""

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_first,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from evenkeel.llm.bucket_join import BucketJoin, blocks_per_bucket, merge_forests
from evenkeel.llm.corpus import (
    DOC_KEY,
    join_findings,
    document_key,
    unique_column_name,
    with_struct_fields,
)
from evenkeel.llm.shingles import PrefixFilter
from evenkeel.operators.joins import SALT, Salting, lookup_join
from evenkeel.plans.materialize import materialize, materialize_and_count, scratch_scope


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = False,
    one_in: int = 10,
    block_sets: int = 128,
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id`, `key` and `leads`.

    Two documents are linked if the Jaccard similarity of their `shingle_sets` is at least `threshold`.
    `component_id` is the minimum `doc_id` in the connected component, and `leads` flags the component's leader,
    the document with the minimum key.

    `count_links` adds `n_links`, the number of other directly linked rows, including exact duplicates. This
    requires comparing documents already known to be connected, which is quadratic in a group of near duplicates.

    Texts that are null or have no words produce no shingles and no links. Duplicate rows are linked to each other
    and share the same `leads` value. `component_id` is null only if every id in the component is null. Empty input
    returns an empty result, and other columns of `docs` are ignored.

    `one_in` and `block_sets` affect performance only. Shingle frequencies are first counted using a `PrefixFilter`
    with `one_in`; lower it if unrelated texts share more than a third of their shingles. Each task joins two blocks
    of up to roughly `block_sets` sets, or fewer if the sets are large.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    spark = docs.sparkSession
    prefix_filter = PrefixFilter(
        width, Fraction(threshold).limit_denominator(1_000_000), one_in
    )
    with scratch_scope(spark) as materialize_result:
        keyed_docs = docs.select(document_key().alias(DOC_KEY), "doc_id", "text")
        profiles = materialize(
            with_struct_fields(keyed_docs, prefix_filter.profile(spark, "text")).drop(
                "text"
            )
        )
        nodes = materialize(
            profiles.filter(col("size") > 0)
            .groupBy("digest", "size")
            .agg(
                F.min(DOC_KEY).alias(DOC_KEY),
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        members, texts = _find_candidates(
            docs, profiles, nodes, prefix_filter, block_sets
        )
        forests = BucketJoin(texts, width, prefix_filter.threshold, block_sets).forests(
            members, count_links
        )
        groups = lookup_join(
            profiles.drop("prefix"), _resolve_components(nodes, forests), "digest"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("leader.doc_id", "doc_id").alias("component_id"),
            DOC_KEY,
            (coalesce(col("leader")[DOC_KEY], DOC_KEY) == col(DOC_KEY)).alias("leads"),
            zeroifnull("n_links").alias("n_links"),
        )
        return materialize_result(groups if count_links else groups.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one leader row per group from `near_duplicate_groups`. Rows without words have no group and are all kept."""
    groups = near_duplicate_groups(docs, width, threshold)
    is_leader_col = unique_column_name(docs, "_leads")
    # Keys with rows to drop: non-leaders, and leaders that have duplicate rows.
    duplicate_keys, duplicate_leader_count = materialize_and_count(
        groups.filter(col("n_shingles") > 0)
        .groupBy(DOC_KEY, col("leads").alias(is_leader_col))
        .count()
        .filter(~col(is_leader_col) | (col("count") > 1))
        .drop("count"),
        col(is_leader_col),
    )
    flagged_docs = join_findings(docs, duplicate_keys)
    deduplicated = flagged_docs.filter(col(is_leader_col).isNull())
    if duplicate_leader_count:
        deduplicated = deduplicated.union(
            flagged_docs.filter(is_leader_col).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(is_leader_col)


def _find_candidates(
    docs: DataFrame,
    profiles: DataFrame,
    nodes: DataFrame,
    prefix_filter: PrefixFilter,
    block_sets: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the (`node`, `bucket`) assignments of candidate nodes, and the `text` of those nodes."""
    members = _assign_buckets(
        profiles, nodes.withColumnRenamed("copies", "rows"), prefix_filter
    )
    candidates = materialize(
        nodes.join(members, "node", "semi").select(DOC_KEY, "node", "copies")
    )
    texts = materialize(
        join_findings(docs.select("doc_id", "text"), candidates, "inner")
        .drop("doc_id")
        .distinct()
    )

    block_counts, n_oversized = materialize_and_count(
        blocks_per_bucket(members, block_sets), col("blocks") > 1
    )
    if n_oversized:
        # Boilerplate shared by many short texts can fill their prefixes. Count all their shingles to separate them.
        members = lookup_join(members, block_counts, "bucket", "inner")
        texts_to_refine = texts.join(members.filter(col("blocks") > 1), "node", "semi")
        full_filter = replace(prefix_filter, one_in=1)
        full_profiles = materialize(
            with_struct_fields(
                texts_to_refine, full_filter.profile(docs.sparkSession, "text")
            ).drop("text")
        )
        refined = _assign_buckets(
            full_profiles, full_profiles.withColumn("rows", lit(1)), full_filter
        )
        members = materialize(
            members.filter(col("blocks") == 1)
            .drop("blocks")
            .unionByName(refined)
            .distinct()
        )
    return members, texts


def _assign_buckets(
    profiles: DataFrame, nodes: DataFrame, prefix_filter: PrefixFilter
) -> DataFrame:
    """Return (`node`, `size`, `bucket`) rows such that any two similar nodes share a bucket.

    Each node has `rows` identical rows in `profiles`. Two prefixes that share k shingles still share one after
    each drops its k - 1 most frequent. A shingle's bucket is the minimum id of the sets containing it, so the many
    shingles shared by near duplicates map to very few buckets. Hot shingles, those frequent enough to fill a task,
    are salted across all tasks, ranked as the most frequent and used as their own bucket key.
    """
    set_id = xxhash64("digest").alias("set")
    postings = profiles.select(set_id, explode("prefix").alias("shingle"))
    salting = Salting.detect(postings, "shingle")
    is_hot = salting.is_hot("shingle")
    shingle_window = Window.partitionBy("shingle", SALT)
    shared_counts = (
        salting.scatter_for_shuffle(postings, "shingle")
        .select(
            "set",
            when(~is_hot, count("*").over(shingle_window)).alias("frequency"),
            when(is_hot, col("shingle"))
            .otherwise(F.min("set").over(shingle_window))
            .alias("bucket"),
            (
                is_hot
                | (
                    F.min("set").over(shingle_window)
                    < F.max("set").over(shingle_window)
                )
            ).alias("is_shared"),
        )
        .filter("is_shared")
        .groupBy("set", "frequency", "bucket")
        .count()
    )
    frequency_window = Window.partitionBy("set").orderBy(
        desc_nulls_first("frequency"), "bucket"
    )
    return materialize(
        shared_counts.withColumn("passed", F.sum("count").over(frequency_window))
        .join(nodes.select(set_id, "node", "size", "rows"), "set")
        .filter(col("passed") >= prefix_filter.least_shared(col("size")) * col("rows"))
        .select("node", "size", "bucket")
        .distinct()
    )


def _resolve_components(nodes: DataFrame, forests: DataFrame) -> DataFrame:
    """Return the component `leader` and `n_links` for each `digest` whose documents have at least one link."""
    linked_nodes = materialize(
        nodes.join(merge_forests(forests), "node", "left")
        .join(
            forests.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .select(
            "digest",
            struct(DOC_KEY, "doc_id").alias("first"),
            coalesce("component", "node").alias("component"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
        .filter(col("n_links") > 0)
    )
    leaders = materialize(
        linked_nodes.groupBy("component").agg(F.min("first").alias("leader"))
    )
    return materialize(
        lookup_join(linked_nodes, leaders, "component").select(
            "digest", "leader", "n_links"
        )
    )
