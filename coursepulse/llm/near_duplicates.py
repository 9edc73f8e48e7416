"""Exact Jaccard similarity self-join on word shingles, and clustering of the matched documents.

1. Exact duplicates are removed; the lowest `doc_id` represents each distinct text.
2. Shingles are counted over the corpus for prefix filtering: two similar documents must share one
   of the rarest fifth of their shingles (for a threshold of 0.8). Most documents have no recurring
   shingle in that prefix and are pruned.
3. *Duplicate profiles*, such as pages from one template, have the same size and differ only in
   shingles unique to each text. They match the same documents, so they collapse into one *point*.
4. A point is assigned to a *block* for each blocking key (home) of its prefix shingles, usually one
   or two. A skewed block is split into chunks, and each pair of chunks is a *tile* that can run in
   a separate task.
5. Within a tile, R-trees of count vectors prune candidate pairs, and the rest are verified. A task
   emits only a spanning forest and per-document link counts, never the pairs.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm import fingerprints
from coursepulse.llm.arrays import Ragged, from_binary, lengths_to_offsets, run_offsets
from coursepulse.llm.count_tree import CountIndex, is_similar, pairwise_overlaps
from coursepulse.llm.tasks import (
    MEGABYTE,
    read_table,
    to_spark_schema,
    iter_text_batches,
    rebatch_by_key,
    exclude_documents,
)
from coursepulse.llm.words import shingle_sets, tokenize_whitespace
from coursepulse.operators.graphs import connected_components
from coursepulse.operators.groups import aggregate_by_group
from coursepulse.operators.joins import broadcast_if_small
from coursepulse.sources.folders import checkpoint_to_shared_storage

SHINGLE_WORDS = 5
THRESHOLD = 0.8
CHUNK_BYTES = 2 * MEGABYTE

# Minimum size charged per member, which bounds the row count of a chunk of short texts.
_MIN_MEMBER_BYTES = 1024

_PROFILES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "copies": pa.int64(),
        "n_shingles": pa.int64(),
        "blocks": pa.list_(pa.int64()),
        "recurring": pa.binary(),
    }
)
_LINKS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "root": pa.int64(), "n_links": pa.int64()}
)


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    chunk_bytes: int = CHUNK_BYTES,
    group_bytes: int = fingerprints.GROUP_BYTES,
    count_links: bool = True,
) -> DataFrame:
    """Return each `doc_id` with `n_shingles`, `component_id` (lowest connected id) and `n_links`.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    `threshold`. Text is split on ASCII whitespace, and A to Z are lowercased. A text with too few
    words is a single shingle; a null or blank text has no links. Shingles are compared as 64-bit
    hashes.

    Rows are deduplicated by id, keeping one of their texts. Rows with a null id are dropped.
    `chunk_bytes` and `group_bytes` only affect task size.

    Counting links among near duplicates with distinct profiles is quadratic in the cluster size.
    With `count_links=False`, `n_links` is omitted and a densely linked cluster takes linear work.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    text = F.coalesce("text", F.lit("")).alias("text")
    docs = docs.where(F.isnotnull("doc_id")).select(F.col("doc_id").cast("long"), text)

    copies = checkpoint_to_shared_storage(_find_exact_duplicates(docs))
    num_groups = fingerprints.estimate_text_groups(docs, group_bytes)
    profiles = checkpoint_to_shared_storage(
        fingerprints.with_corpus_counts(
            _deduplicate_texts(docs, copies, num_groups),
            num_groups,
            partial(_extract_shingle_occurrences, shingle_words),
            partial(_build_profiles, shingle_words, exact_threshold),
            _PROFILES_SCHEMA,
        )
    )
    duplicate_profiles = checkpoint_to_shared_storage(
        _find_duplicate_profiles(profiles, exact_threshold)
    )
    links = _find_block_links(
        _points(profiles, duplicate_profiles), exact_threshold, chunk_bytes, count_links
    )

    duplicate_docs = copies.where("doc_id != original").select("doc_id", "original")
    doc_to_original = duplicate_docs.union(profiles.select("doc_id", "doc_id"))
    text_components = _assign_text_components(profiles, duplicate_profiles, links)
    has_words = F.col("n_shingles") > 0
    result = doc_to_original.join(text_components, "original").select(
        "doc_id",
        "n_shingles",
        F.when(has_words, F.col("component"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(has_words, F.col("n_links")).otherwise(0).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows with the lowest `doc_id` in each cluster, and rows with a null id."""
    clusters = cluster_by_jaccard(docs, shingle_words, threshold, count_links=False)
    return exclude_documents(docs, clusters.where("doc_id != component_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def _find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return each `doc_id` with a duplicated text, plus that text's lowest id and copy count."""
    digest = F.max_by(F.unhex(F.sha2("text", 256)), F.xxhash64("text"))
    digests = docs.groupBy("doc_id").agg(digest.alias("digest"))
    texts = aggregate_by_group(
        digests, ["digest"], original=F.min("doc_id"), copies=F.count("*")
    )
    return digests.join(texts.where("copies > 1"), "digest").drop("digest")


def _deduplicate_texts(docs: DataFrame, copies: DataFrame, groups: int) -> DataFrame:
    """Return distinct texts with their `group`. Uses a union, not a join, to shuffle texts once."""
    combined = docs.withColumn("version", F.xxhash64("text")).unionByName(copies, True)
    grouped = combined.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    merged = (
        grouped.repartition("group")
        .groupBy("group", "doc_id")
        .agg(
            F.max_by("text", "version").alias("text"),
            F.max("original").alias("original"),
            F.coalesce(F.max("copies"), F.lit(1)).alias("copies"),
        )
    )
    return merged.where("original is null or original = doc_id").drop("original")


def _compute_shingles(texts: pa.ChunkedArray, width: int) -> Ragged:
    batches = [
        shingle_sets(tokenize_whitespace(batch), width)
        for batch in iter_text_batches(texts, MEGABYTE // 4)
    ]
    lengths = np.concatenate([batch.lengths for batch in batches])
    return Ragged(
        np.concatenate([batch.values for batch in batches]), lengths_to_offsets(lengths)
    )


def _extract_shingle_occurrences(
    width: int, rows: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    shingles = _compute_shingles(rows.sort_by("doc_id")["text"], width)
    return shingles.values, shingles.row_numbers()


def _build_profiles(
    width: int, threshold: Fraction, rows: pa.Table, look_up: fingerprints.Lookup
) -> pa.Table:
    """Return each text's shingle count, plus blocks and recurring shingles for match candidates."""
    shingles = _compute_shingles(rows["text"], width)
    counts, block_keys = look_up(shingles.values)
    recurring, counts, block_keys = (
        Ragged(values, shingles.offsets).where(counts > 1)
        for values in (shingles.values, counts, block_keys)
    )
    min_overlap = -(-shingles.lengths * threshold.numerator // threshold.denominator)
    # Unique shingles are the rarest, so they fill the rest of the prefix.
    prefix_lengths = recurring.lengths - np.maximum(min_overlap, 1) + 1
    blocks = [[]] * len(rows)
    payloads = [None] * len(rows)
    for row in np.flatnonzero(prefix_lengths > 0):
        prefix_idx = np.lexsort((block_keys.row(row), counts.row(row)))[
            : prefix_lengths[row]
        ]
        blocks[row] = np.unique(block_keys.row(row)[prefix_idx])
        payloads[row] = recurring.row(row).tobytes()
    columns = [rows["doc_id"], rows["copies"], shingles.lengths, blocks, payloads]
    return pa.table(columns, schema=_PROFILES_SCHEMA)


def _find_duplicate_profiles(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Map each `doc_id` with a duplicate profile to its `point`, the lowest id with that profile.

    `weight` is the group size including exact duplicates, and `are_linked` is whether its members
    match each other. Groups of two are left to the R-trees, as collapsing them would save nothing.
    """
    overlap = F.length("recurring").cast("long") / np.dtype(np.uint64).itemsize
    size = F.col("n_shingles")
    keyed = profiles.where(F.isnotnull("recurring")).select(
        "doc_id",
        "copies",
        "n_shingles",
        F.unhex(F.sha2("recurring", 256)).alias("digest"),
        is_similar(overlap.cast("long"), size, size, threshold).alias("are_linked"),
    )
    keyed = checkpoint_to_shared_storage(keyed)
    key_cols = ["digest", "n_shingles"]
    groups = aggregate_by_group(
        keyed, key_cols, point=F.min("doc_id"), weight=F.sum("copies"), n=F.count("*")
    )
    return keyed.join(groups.where("n > 2"), key_cols).select(
        "doc_id", "point", "weight", "are_linked"
    )


def _points(profiles: DataFrame, duplicate_profiles: DataFrame) -> DataFrame:
    """Return the profiles to compare, collapsing duplicates into one with their total `copies`."""
    weights = duplicate_profiles.selectExpr(
        "doc_id", "if(doc_id = point, weight, 0) as weight"
    )
    candidates = profiles.where(F.isnotnull("recurring"))
    weighted = candidates.join(
        broadcast_if_small(weights, duplicate_profiles.count()), "doc_id", "left"
    )
    return weighted.withColumn("copies", F.coalesce("weight", "copies")).where(
        "copies > 0"
    )


def _assign_text_components(
    profiles: DataFrame, duplicate_profiles: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each distinct text (`original`) with its `n_shingles`, `component` and `n_links`."""
    texts = (
        profiles.select("doc_id", "copies", "n_shingles")
        .join(duplicate_profiles, "doc_id", "left")
        .withColumn("point", F.coalesce("point", "doc_id"))
        .join(_assign_point_components(links), "point", "left")
        .withColumnRenamed("doc_id", "original")
    )
    # Duplicate profiles that do not match each other are still connected through any other match.
    default_component = F.when(F.col("are_linked"), F.col("point")).otherwise(
        F.col("original")
    )
    clique_size = F.when(F.col("are_linked"), F.col("weight")).otherwise(
        F.col("copies")
    )
    return aggregate_by_group(
        texts,
        ["original"],
        n_shingles=F.first("n_shingles"),
        component=F.first(F.coalesce("component", default_component)),
        n_links=F.first(F.coalesce("n_links", F.lit(0)) + clique_size - 1),
    )


def _assign_point_components(links: DataFrame) -> DataFrame:
    """Return each linked `point` with its `component` and its `n_links` to other points."""
    combined = links.unionByName(_find_components(links), allowMissingColumns=True)
    return aggregate_by_group(
        combined.withColumnRenamed("doc_id", "point"),
        ["point"],
        component=F.min(F.coalesce("component", "point")),
        n_links=F.sum("n_links"),
    )


def _find_block_links(
    profiles: DataFrame, threshold: Fraction, chunk_bytes: int, count_links: bool
) -> DataFrame:
    """Find all links in each block or, without `count_links`, enough to connect the components."""
    members = profiles.withColumn("block", F.explode("blocks"))
    load = (
        F.sum(F.greatest(F.length("recurring"), F.lit(_MIN_MEMBER_BYTES))) / chunk_bytes
    )
    blocks = members.groupBy("block").agg(
        F.least(F.ceil(load), F.count("*")).alias("chunks")
    )
    skewed_blocks = checkpoint_to_shared_storage(blocks.where("chunks > 1"))
    skewed_count = skewed_blocks.count()
    members = members.join(
        broadcast_if_small(skewed_blocks, skewed_count), "block", "left"
    )
    num_chunks = F.coalesce("chunks", F.lit(1))
    if count_links or skewed_count == 0:
        return checkpoint_to_shared_storage(
            _links(
                _replicate_to_tiles(
                    members, _assign_chunk(num_chunks), _first(num_chunks)
                ),
                threshold,
            )
        )

    # The first pass compares each chunk only with itself and its neighbours in a binary tree. The
    # largest resulting component, the block's core, need not be compared with itself again.
    neighbours = F.expr(
        "array_distinct(array(chunk div 2, chunk, 2 * chunk, 2 * chunk + 1))"
    )
    first_pass_tiles = _replicate_to_tiles(
        members,
        _assign_chunk(num_chunks),
        F.filter(neighbours, lambda chunk: chunk < num_chunks),
    )
    first_pass_links = checkpoint_to_shared_storage(_links(first_pass_tiles, threshold))
    clustered = (
        members.where("chunks > 1")
        .join(_find_components(first_pass_links), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    component_loads = clustered.groupBy("block", "component").agg(load.alias("load"))
    cores = component_loads.groupBy("block").agg(
        F.max_by("component", "load").alias("core"),
        F.ceil(F.max("load")).alias("core_chunks"),
        F.ceil(F.sum("load") - F.max("load")).alias("other_chunks"),
    )
    cores = checkpoint_to_shared_storage(cores.where("other_chunks > 0"))
    in_core = F.expr("component = core")
    core_chunks = F.col("core_chunks")
    other_chunks = F.col("other_chunks")
    tiles = _replicate_to_tiles(
        clustered.join(broadcast_if_small(cores, skewed_count), "block"),
        F.when(in_core, other_chunks + _assign_chunk(core_chunks)).otherwise(
            _assign_chunk(other_chunks)
        ),
        _first(F.when(in_core, other_chunks).otherwise(other_chunks + core_chunks)),
    )
    return first_pass_links.union(
        checkpoint_to_shared_storage(_links(tiles, threshold))
    )


def _assign_chunk(num_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "block"), num_chunks)


def _first(num_chunks: Column) -> Column:
    return F.sequence(F.lit(0), num_chunks - 1)


def _replicate_to_tiles(
    members: DataFrame, chunk: Column, paired_chunks: Column
) -> DataFrame:
    """Replicate each member to one tile (`block`, `low`, `high`) per chunk paired with its own."""
    paired = members.withColumn("chunk", chunk).withColumn(
        "other", F.explode(paired_chunks)
    )
    tile_cols = [
        F.least("chunk", "other").alias("low"),
        F.greatest("chunk", "other").alias("high"),
    ]
    return paired.select(*_PROFILES_SCHEMA.names, "block", "chunk", *tile_cols)


def _find_components(links: DataFrame) -> DataFrame:
    edges = links.selectExpr("doc_id as a", "root as b")
    return connected_components(edges).toDF("doc_id", "component")


def _links(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the union-find `root` and `n_links` of each linked document within each tile."""
    tile_key = ["block", "low", "high"]

    def join_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, tile_key, MEGABYTE):
            doc_ids = rows["doc_id"].to_numpy()
            copies = rows["copies"].to_numpy()
            roots = np.arange(len(rows))
            n_links = np.zeros(len(rows), np.int64)
            for left, right in _find_similar_pairs(rows, threshold):
                np.add.at(n_links, left, copies[right])
                np.add.at(n_links, right, copies[left])
                _union_pairs(roots, left, right)
            linked = n_links > 0
            columns = [doc_ids[linked], doc_ids[roots[linked]], n_links[linked]]
            yield pa.record_batch(columns, schema=_LINKS_SCHEMA)

    # Near duplicates compress well in a shuffle, so AQE would coalesce to too few partitions.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_tiles = tiles.repartition(num_partitions, *tile_key).sortWithinPartitions(
        *tile_key, "doc_id"
    )
    return sorted_tiles.mapInArrow(join_tiles, to_spark_schema(_LINKS_SCHEMA))


def _find_similar_pairs(
    rows: pa.Table, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of similar pairs in a batch of complete tiles, one leaf pair at a time."""
    block, low, high, chunk, sizes = (
        rows[name].to_numpy()
        for name in ("block", "low", "high", "chunk", "n_shingles")
    )
    shingles = from_binary(rows["recurring"], np.uint64)
    index = CountIndex(shingles, sizes, threshold)
    block_counts = pc.list_value_length(rows["blocks"]).to_numpy()
    blocks = Ragged(
        pc.list_flatten(rows["blocks"]).to_numpy(), lengths_to_offsets(block_counts)
    )
    earlier_blocks = blocks.where(blocks.values < np.repeat(block, block_counts))

    for tile in np.split(np.arange(len(rows)), run_offsets(block, low, high)[1:-1]):
        sides = [
            tile[chunk[tile] == chunk_id] for chunk_id in {low[tile[0]], high[tile[0]]}
        ]
        if len(tile) < 2 or not all(map(len, sides)):
            continue
        trees = [index.tree(side) for side in sides]
        for left_leaf, right_leaf in index.leaf_pairs(trees[0], trees[-1]):
            left = left_leaf.members
            right = right_leaf.members
            # Count a pair only in its first shared block to avoid double counting.
            mask = (
                pairwise_overlaps(earlier_blocks.take(left), earlier_blocks.take(right))
                == 0
            )
            if left_leaf is right_leaf:
                mask &= left[:, None] < right
            if mask.any() and (mask := mask & index.survivors(left, right)).any():
                keep_left = mask.any(axis=1)
                keep_right = mask.any(axis=0)
                left = left[keep_left]
                right = right[keep_right]
                mask = mask[keep_left][:, keep_right]
                overlaps = pairwise_overlaps(shingles.take(left), shingles.take(right))
                mask &= is_similar(overlaps, sizes[left, None], sizes[right], threshold)
                left_idx, right_idx = np.nonzero(mask)
                yield left[left_idx], right[right_idx]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so every row points to its root."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
