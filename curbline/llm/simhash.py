"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

Each LSH table buckets fingerprints by the bits selected by one mask. The masks follow Pagh,
"Locality-sensitive Hashing without False Negatives" (2016): for any two fingerprints within the
Hamming radius, some mask excludes all differing bits, so the pair shares a bucket in that table.

Fingerprints are deduplicated before the search. Oversized buckets are split recursively on the
bits their mask excluded. Each bucket emits a spanning forest rather than all matching pairs.
"""

from functools import cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from curbline.llm.arrays import (
    LOWERCASE_TABLE,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    find_run_offsets,
    split_words,
    to_bytes,
    translate,
)
from curbline.llm.columns import document_key, unused_column_name
from curbline.llm.tasks import apply_text_udf, map_shards, shard_count, make_arrow_udf
from curbline.operators.graphs import connected_components
from curbline.operators.joins import broadcast_if_small, union_all
from curbline.operators.ranking import top_k_per_group
from curbline.storage import materialize, scratch_folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Up to this size, comparing within a bucket is cheaper than shuffling it into 15 more tables.
MAX_BUCKET_SIZE = 1024

_SEED = 42
_SHARD_ENTRIES = 1 << 19
_BITS_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1


def fingerprints(texts: pa.StringArray, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Compute each text's signed 64-bit SimHash: the strict bitwise majority of shingle XXH64s."""
    words = split_words(translate(texts, LOWERCASE_TABLE))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = ranges(words.bounds[:-1], shingle_counts)
    text_idx = offsets_to_parent_indices(lengths_to_offsets(shingle_counts))
    data, offsets = to_bytes(pc.binary_join_element_wise(words.values, "", " "))
    buffer = data.tobytes()
    spans = zip(offsets[starts].data, (offsets[starts + widths[text_idx]] - 1).data)
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[start:end], _SEED) for start, end in spans), "<u8"
    )
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


@cache
def covering_masks(radius: int, agreed: int = 0) -> list[int]:
    """Return signed masks extending ``agreed`` such that one excludes any ``radius`` free bits.

    Each free bit (not in ``agreed``) is labelled with a non-zero vector of ``radius + 1`` bits. A
    vector's mask selects the bits whose label has an odd dot product with it. No ``radius`` labels
    can span the space, so some vector is orthogonal to all of them. Unit vectors are assigned
    first, so every mask adds a bit as long as more than ``radius`` free bits remain.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [
        bit for bit in [*(1 << pos for pos in range(63)), -1 << 63] if not agreed & bit
    ]
    labels = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    return [
        agreed
        + sum(bit for bit, label in labels.items() if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find root of each node, applying path compression in place."""
    while ((ancestors := parent[parent[nodes]]) != parent[nodes]).any():
        parent[nodes] = ancestors
    return ancestors


def _union_sets(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while left.size:
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        disjoint = left != right
        left, right = (
            np.minimum(left, right)[disjoint],
            np.maximum(left, right)[disjoint],
        )
        parent[right] = left


def _link_within_buckets(entries: pa.Table, radius: int) -> pa.Table:
    """Link each fingerprint to the smallest one in its connected component within the bucket."""
    masks = entries["mask"].to_numpy()
    hashes = entries["fingerprint"].to_numpy()
    order = np.lexsort([hashes, hashes & masks, masks])
    masks, hashes = masks[order], hashes[order]
    bucket_offsets = find_run_offsets(masks, hashes & masks)
    bucket_end = bucket_offsets[1:][offsets_to_parent_indices(bucket_offsets)]
    bits = hashes.view(np.uint64)
    left = nodes = np.arange(len(hashes))
    parent = nodes.copy()
    for gap in range(1, np.diff(bucket_offsets).max()):
        left = left[left + gap < bucket_end[left]]
        matches = left[np.bitwise_count(bits[left] ^ bits[left + gap]) <= radius]
        _union_sets(parent, matches, matches + gap)
    roots = _find_roots(parent, nodes)
    return pa.table({"src": hashes, "dst": hashes[roots]}).filter(roots != nodes)


def _refine_masks(spark: SparkSession, radius: int) -> Column:
    def extend_masks(masks: pa.Array) -> pa.Array:
        return pa.array([covering_masks(radius, mask) for mask in masks.to_pylist()])

    return make_arrow_udf(spark, extend_masks, "array<bigint>")("mask")


def build_fingerprint_edges(
    fingerprints_df: DataFrame,
    radius: int = MAX_DISTANCE,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Build edges (``src``, ``dst``) with the same connectivity as all pairs within ``radius``."""
    if bucket_limit < 2**radius:
        raise ValueError("No mask can split a bucket below 2 ** radius fingerprints.")
    spark = fingerprints_df.sparkSession
    bucket_key = ["mask", "bits"]
    edge_dfs = []
    masks = array(*(lit(mask).cast("bigint") for mask in covering_masks(radius)))
    build_edges = partial(_link_within_buckets, radius=radius)
    with scratch_folder(spark, "buckets") as scratch:
        pending_df = materialize(
            fingerprints_df.select("fingerprint").distinct(), scratch / "distinct"
        )
        for depth in count():
            entries_df = pending_df.select("fingerprint", explode(masks).alias("mask"))
            entries_df = entries_df.withColumn(
                "bits", col("fingerprint").bitwiseAND(col("mask"))
            )
            sizes_df = (
                entries_df.groupBy(bucket_key)
                .count()
                .filter(col("count") > bucket_limit)
            )
            oversized_df = materialize(
                sizes_df.select(bucket_key), scratch / f"crowded-{depth}"
            )
            within_limit_df = entries_df.join(
                broadcast_if_small(oversized_df), bucket_key, "left_anti"
            )
            num_entries = pending_df.count() * len(covering_masks(radius))
            num_shards = shard_count(spark, num_entries, _SHARD_ENTRIES)
            edge_dfs.append(
                map_shards(
                    within_limit_df,
                    struct(bucket_key),
                    num_shards,
                    build_edges,
                    "src long, dst long",
                )
            )
            if oversized_df.isEmpty():
                return materialize(union_all(edge_dfs).distinct())
            overflow_df = entries_df.join(
                broadcast_if_small(oversized_df), bucket_key, "left_semi"
            )
            pending_df = materialize(
                overflow_df.drop("bits"), scratch / f"pending-{depth}"
            )
            masks = _refine_masks(spark, radius)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component`` (min connected fingerprint)."""
    spark = docs.sparkSession
    fingerprint = apply_text_udf(
        spark, partial(fingerprints, shingle_words=shingle_words), "bigint"
    )
    fingerprints_df = docs.select(
        document_key().alias("key"), fingerprint.alias("fingerprint")
    )
    with scratch_folder(spark, "simhash") as scratch:
        fingerprints_df = materialize(fingerprints_df, scratch / "fingerprints")
        components_df = connected_components(
            build_fingerprint_edges(fingerprints_df, max_distance)
        )
        joined_df = fingerprints_df.join(
            components_df, col("fingerprint") == col("node"), "left"
        )
        component = coalesce("component", "fingerprint").alias("component")
        return materialize(joined_df.select("key", "fingerprint", component))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Shingles are word n-grams, ASCII-lowercased and weighted by frequency. Documents are linked if
    their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the smallest
    ``doc_id`` in the connected component.

    A text shorter than a shingle counts as one shingle. Null and blank texts have fingerprint zero
    and are matched normally. Long texts are not truncated. Rows with a null id are grouped too, but
    ``component_id`` is null only if every id in the group is null. Rows sharing an id are
    fingerprinted independently. Other columns are ignored. Empty input yields empty output.
    """
    members_df = _assign_components(docs, shingle_words, max_distance)
    component_ids_df = members_df.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id")
    )
    labelled_df = members_df.join(
        broadcast_if_small(materialize(component_ids_df)), "component"
    )
    return labelled_df.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group in ``near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by a hash of the row,
    and only rows with the same id and text need to be shuffled together for that.
    """
    sort_key = struct(isnull("key.doc_id"), "key", "count")
    members_df = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("component", "key")
        .count()
    )
    canonical_df = members_df.groupBy("component").agg(F.min(sort_key).alias("leader"))
    key_col = unused_column_name(docs)
    canonical_df = materialize(
        canonical_df.select(col("leader.key").alias(key_col), "leader.count")
    )

    def filter_docs(keys_df: DataFrame) -> DataFrame:
        return docs.withColumn(key_col, document_key()).join(
            broadcast_if_small(keys_df), key_col, "semi"
        )

    if canonical_df.filter("count > 1").isEmpty():
        return filter_docs(canonical_df).drop(key_col)
    unique_df = filter_docs(canonical_df.filter("count = 1"))
    tied_df = filter_docs(canonical_df.filter("count > 1"))
    tiebreaker = xxhash64(to_json(struct("*").dropFields("text")))
    rank_col = unused_column_name(tied_df)
    return unique_df.union(
        top_k_per_group(tied_df, [key_col], [tiebreaker], 1, rank_col).drop(rank_col)
    ).drop(key_col)
