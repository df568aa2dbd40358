"""Near-duplicate document clustering based on bags of word shingles.

1. Identical bags are collapsed into one *node*, so exact duplicates add no further cost.
2. Nodes whose BagMinHash signatures match in a band share an LSH bucket.
3. Each bucket member is compared only with the bucket's most central member.
4. If the bucket's other members are still in different clusters, an exact prefix filter (Xiao,
   Wang, Lin and Yu, WWW 2008) finds the remaining candidate pairs among them.

Buckets are never capped, collected or expanded into all pairs. Every edge is verified against the
full texts, and only texts that share a bucket are shuffled.
"""

from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    sequence,
    struct,
    xxhash64,
)

from tidewatch.llm.bagminhash import ShingleBag, hash_bands, compute_signatures
from tidewatch.llm.rows import (
    materialize_lookup,
    row_key,
    semi_join_keys,
    anti_join_keys,
)
from tidewatch.llm.text import valid_text
from tidewatch.operators.graphs import connected_components
from tidewatch.sources.storage import store

_TEXTS_PER_BATCH = 128
# Floating-point tolerance, so that values exactly on a bound still pass.
_EPSILON = 1e-6
_SIZE_BUCKET_RATIO = 1.02


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose weighted Jaccard similarity is at least ``threshold``.

    Each connected component is a cluster (a "class" in the output columns). The default bands have
    a false negative rate of 1 in 56,000 at a similarity of exactly 0.8, and 1 in 25 million at 0.85.

    Case and ASCII punctuation are ignored. A text shorter than one shingle only matches texts with
    the same words, and a text with no words only matches identical text. Null text is treated as
    empty. IDs may be null or duplicated, since rows are keyed by ID and text. Other columns are
    ignored.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    slots_per_band: int = 6

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.bands, self.slots_per_band
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError("the threshold must be in (0, 1] and all sizes positive")

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` (its cluster's minimum ID) and ``class_size``."""
        return self._classify(docs).select(
            "key.doc_id", col("keeper.doc_id").alias("class_id"), "class_size"
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one unchanged row per cluster, choosing the smallest ID."""
        duplicates = self._classify(docs).filter(col("class_size") > 1)
        key_counts = store(duplicates.groupBy("key", "keeper").count())
        is_canonical = col("key") == col("keeper")
        is_repeated = col("count") > 1
        unique_docs = anti_join_keys(
            docs, key_counts.filter(~is_canonical | is_repeated)
        )
        repeated_docs = semi_join_keys(
            docs, key_counts.filter(is_canonical & is_repeated)
        )
        deduplicated = repeated_docs.groupBy(row_key()).agg(
            first(struct("*")).alias("row")
        )
        return unique_docs.union(deduplicated.select("row.*"))

    def _classify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key``, ``keeper`` (its cluster's minimum key) and ``class_size``."""
        texts = docs.select(row_key(), valid_text("text").alias("text"))
        sketches = store(
            texts.select("key", self._sketch().alias("of")).select("key", "of.*")
        )
        nodes = store(
            sketches.groupBy("bag")
            .agg(F.min("key"), count("*"), first("bands"))
            .toDF("bag", "key", "rows", "bands")
            .withColumn("node", monotonically_increasing_id())
        )
        clustered_nodes = store(
            nodes.join(self._components(nodes, texts), "node", "left")
            .filter(isnotnull("component") | (col("rows") > 1))
            .select(
                "bag", "key", "rows", coalesce("component", "node").alias("component")
            )
        )
        clusters = clustered_nodes.groupBy("component").agg(
            F.min("key").alias("keeper"), F.sum("rows").alias("class_size")
        )
        bag_clusters = clustered_nodes.select("bag", "component").join(
            materialize_lookup(clusters), "component"
        )
        return sketches.join(
            materialize_lookup(bag_clusters.drop("component")), "bag", "left"
        ).select(
            "key",
            coalesce("keeper", "key").alias("keeper"),
            coalesce("class_size", lit(1)).alias("class_size"),
        )

    def _components(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the connected ``component`` of each ``node`` with at least one edge."""
        members = _get_bucket_members(nodes)
        leader_pairs = store(
            members.select("node", "leader").toDF("src", "dst").distinct()
        )
        candidate_nodes = leader_pairs.select(
            explode(array("src", "dst")).alias("node")
        ).distinct()
        candidate_keys = materialize_lookup(
            nodes.select("key", "node").join(candidate_nodes, "node")
        )
        texts = store(
            texts.join(candidate_keys, "key").drop("key").dropDuplicates(["node"])
        )
        components = connected_components(self._verified(leader_pairs, texts))

        unresolved = texts.join(
            materialize_lookup(_get_unresolved_members(members, components)), "node"
        )
        extra_edges = store(self._verified(self._possible_pairs(unresolved), texts))
        if extra_edges.isEmpty():
            return components
        return connected_components(
            extra_edges.union(components.select("node", "component"))
        )

    def _possible_pairs(self, texts: DataFrame) -> DataFrame:
        """Return cross-component candidate pairs (``src``, ``dst``) that pass the prefix filter.

        The overlap of two texts is bounded by either one's suffix length (``rest``) at their first
        shared element group (``piece``), so only short prefixes need to be joined. The suffix
        length also bounds the other text's size, so the join key includes a size bucket. Matching
        against components before individual nodes avoids generating pairs within a large cluster.
        """
        suffix_size = col("rest") + _EPSILON
        size = col("size")
        element_groups = _group_shared_elements(
            store(texts.select("node", "component", self._elements()))
        )
        # At threshold t, similar texts overlap by at least t / (1 + t) of their combined size.
        max_match_size = (
            suffix_size * (1 + self.threshold) / self.threshold - size
        ).alias("largest")
        prefixes = element_groups.filter(suffix_size >= self.threshold * size)
        prefixes = store(
            prefixes.select("piece", "node", "component", "size", max_match_size)
        )

        larger_side = prefixes.toDF(
            "piece", "dst", "other", "other_size", "other_largest"
        )
        min_bucket = _size_bucket(self.threshold * col("other_size") - _EPSILON)
        size_buckets = sequence(
            min_bucket, _size_bucket(least("other_size", "other_largest"))
        )
        component_bounds = (
            larger_side.withColumn("step", explode(size_buckets))
            .groupBy("piece", "step", "other")
            .agg(
                F.min("other_size").alias("from_size"),
                F.max("other_largest").alias("up_to"),
            )
        )
        return (
            prefixes.filter(size <= col("largest"))
            .withColumn("step", _size_bucket(size))
            .join(store(component_bounds), ["piece", "step"])
            .filter("component <> other AND from_size <= largest AND size <= up_to")
            .join(larger_side, ["piece", "other"])
            .filter("other_size BETWEEN size AND largest AND size <= other_largest")
            .select(
                least("node", "dst").alias("src"), greatest("node", "dst").alias("dst")
            )
            .distinct()
        )

    def _verified(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the pairs whose exact weighted Jaccard similarity meets the threshold."""

        @arrow_udf("double")
        def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
            # Pairs arrive grouped by the right-hand text, so shingle it only once per batch.
            encoded_right = right.dictionary_encode()
            bags = [self._bag(text) for text in encoded_right.dictionary]
            batch_pairs = zip(left, encoded_right.indices.to_numpy())
            return pa.array(
                [self._bag(a).similarity(bags[b]) for a, b in batch_pairs], pa.float64()
            )

        texts = texts.select("node", "text")
        return (
            pairs.join(texts.toDF("src", "src_text").hint("merge"), "src")
            .join(texts.toDF("dst", "dst_text").hint("merge"), "dst")
            .filter(compute_similarity("src_text", "dst_text") >= self.threshold)
            .select("src", "dst")
        )

    def _sketch(self) -> Column:
        """Compute the shingle digest (``bag``) and LSH band hashes (``bands``) of ``text``."""

        @arrow_udf("bag binary, bands array<bigint>")
        def compute_sketches(texts: pa.Array) -> pa.Array:
            digests = []
            band_hashes = []
            num_slots = self.bands * self.slots_per_band
            for bags in batched(map(self._bag, texts), _TEXTS_PER_BATCH):
                digests += [bag.digest() for bag in bags]
                band_hashes += list(
                    hash_bands(compute_signatures(bags, num_slots), self.bands)
                )
            columns = pa.array(digests, pa.binary()), _to_list_array(band_hashes)
            return pa.StructArray.from_arrays(columns, ["bag", "bands"])

        return compute_sketches("text")

    def _elements(self) -> Column:
        @arrow_udf("array<bigint>")
        def extract_elements(texts: pa.Array) -> pa.Array:
            return _to_list_array([self._bag(text).elements() for text in texts])

        return extract_elements("text").alias("elements")

    def _bag(self, text: pa.StringScalar) -> ShingleBag:
        return ShingleBag.of(text.as_py(), self.shingle_words)


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Pair the ``leader`` of each multi-node ``bucket`` with every other ``node`` in it.

    The leader is the member whose buckets have the largest total size. Among edited copies, this
    is the one closest to the original, and therefore the most likely to match the others.
    """
    node_buckets = nodes.select("node", explode("bands").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").count().filter(col("count") > 1)
    members = store(node_buckets.join(materialize_lookup(shared_buckets), "bucket"))
    node_stats = members.groupBy("node").agg(
        F.sum("count").alias("company"), collect_list("bucket").alias("buckets")
    )
    leaders = (
        node_stats.select("node", "company", explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(max_by("node", struct("company", "node")).alias("leader"))
    )
    with_leaders = members.join(materialize_lookup(leaders), "bucket")
    return with_leaders.filter(col("node") != col("leader")).select(
        "bucket", "leader", "node"
    )


def _get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for members of buckets that span multiple components."""
    member_components = store(
        members.join(components, "node", "left").select(
            "bucket", "node", coalesce("component", "node").alias("component")
        )
    )
    is_mixed = (F.min("component") != F.max("component")).alias("mixed")
    mixed_buckets = (
        member_components.groupBy("bucket")
        .agg(is_mixed)
        .filter("mixed")
        .select("bucket")
    )
    return (
        member_components.join(materialize_lookup(mixed_buckets), "bucket")
        .select("node", "component")
        .distinct()
    )


def _group_shared_elements(node_elements: DataFrame) -> DataFrame:
    """Return each node's element groups (``piece``) and the suffix length (``rest``) at each.

    A group consists of the elements that occur in exactly the same nodes, such as those of a shared
    passage. Groups are ordered rarest first, so boilerplate comes last. Elements found in only one
    component cannot link two components and are dropped.
    """
    columns = F.size("elements").alias("size"), explode("elements").alias("element")
    elements = node_elements.select("node", "component", *columns)
    element_groups = elements.groupBy("element").agg(
        count("*").alias("nodes"),
        bit_xor(xxhash64("node")).alias("piece"),
        (F.min("component") != F.max("component")).alias("crosses"),
    )
    suffix_window = Window.partitionBy("node").orderBy(desc("nodes"), "piece")
    return (
        elements.join(
            materialize_lookup(element_groups.filter("crosses").drop("crosses")),
            "element",
        )
        .groupBy("node", "component", "size", "nodes", "piece")
        .count()
        .withColumn("rest", F.sum("count").over(suffix_window))
    )


def _size_bucket(size: Column) -> Column:
    return floor(log(_SIZE_BUCKET_RATIO, size))


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array(arrays, pa.list_(pa.int64()))
