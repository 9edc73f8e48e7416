"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards. One call per (block, shard) pair
runs a tiled matrix multiplication and keeps each query's top k. The per-shard results are then
merged by tree reduction. Neither side is broadcast, so both can scale.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from coursepulse.llm.tasks import read_table, to_spark_schema

_SCORES_PER_TILE = 1 << 20


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    count: int = 5,
    block_rows: int = 8192,
    shard_rows: int = 4096,
    fan_in: int = 64,
) -> DataFrame:
    """Return the `rank` (one-based), `vec_id` and `score` of the top candidates per `query_id`.

    Both inputs have `vec_id` and `embedding`. A query never matches its own id, and ties go to the
    smaller id. If both hold integer vectors, scores are exact longs, clamped to that type's range;
    otherwise they are doubles. Shorter vectors are treated as zero-padded.

    Rows are ignored if their id or vector is null, or a component is null or non-finite. Duplicate
    ids resolve to the lexicographically greatest vector. The last three arguments only affect task
    size.
    """
    if count < 1 or fan_in < 2:
        raise ValueError("count must be at least 1 and fan_in at least 2")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    # Arrays are sorted in ascending order, so entries store the negated score as `cost`.
    entry_type = pa.struct(
        {"cost": pa.int64() if is_integral else pa.float64(), "vec_id": pa.int64()}
    )
    schema = pa.schema(
        {"query_id": pa.int64(), "shard": pa.int64(), "best": pa.list_(entry_type)}
    )

    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))
    tiles = _group_by_tile(queries, "block", num_blocks, "shard", num_shards).cogroup(
        _group_by_tile(candidates, "shard", num_shards, "block", num_blocks)
    )
    matches = tiles.applyInArrow(
        partial(_search_tile, count, schema), to_spark_schema(schema)
    )

    def take_top_k(entries: Column) -> Column:
        return F.slice(F.sort_array(entries), 1, count)

    while num_shards > 1:
        merged = take_top_k(F.flatten(F.collect_list("best")))
        parent_shard = F.floor(F.col("shard") / fan_in).alias("shard")
        matches = matches.groupBy("query_id", parent_shard).agg(merged.alias("best"))
        num_shards = math.ceil(num_shards / fan_in)
    ranked = matches.select("query_id", F.posexplode(take_top_k(F.col("best"))))
    return ranked.selectExpr(
        "query_id", "pos + 1 as rank", "col.vec_id", "0 - col.cost as score"
    )


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Keep rows with finite vectors and quantize each component x to the integer floor(scale * x)."""
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(_is_finite()).withColumn("embedding", quantized)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches among all embeddings for each `vec_id` divisible by 50."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_matches(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def _is_finite() -> Column:
    return F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.where(F.isnotnull("vec_id") & _is_finite())
    return valid_vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )


def _group_by_tile(
    vectors: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> GroupedData:
    """Group vectors by tile: hash each to a bucket and replicate it across the other side's buckets."""
    bucketed = vectors.withColumn(
        bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))
    )
    replicated = bucketed.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    tiled = replicated.withColumn(replica_col, F.col(replica_col).cast("long"))
    # Pin the partition count: AQE coalesces by shuffle size, but this stage is compute-bound.
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiled.repartition(num_partitions, "block", "shard").groupBy("block", "shard")


def _search_tile(
    count: int, schema: pa.Schema, block: pa.Table, shard: pa.Table
) -> pa.Table:
    if len(block) == 0 or len(shard) == 0:
        return schema.empty_table()
    dim = min(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (block, shard)
    )
    (query_ids, queries), (vec_ids, vectors) = _to_matrix(block, dim), _to_matrix(
        shard, dim
    )
    entry_type = schema.field("best").type.value_type
    is_integral = pa.types.is_integer(entry_type.field("cost").type)
    # Doubles add integers exactly below 2**53. Beyond that, use Python's arbitrary-precision ints.
    max_magnitudes = [
        np.abs(matrix.astype(float)).max(initial=0) for matrix in (queries, vectors)
    ]
    dtype = (
        object if is_integral and dim * math.prod(max_magnitudes) >= 2**53 else float
    )
    queries, vectors = queries.astype(dtype), vectors.astype(dtype)

    results = []
    batch_size = max(1, _SCORES_PER_TILE // len(vec_ids))
    for start in range(0, len(query_ids), batch_size):
        ids = query_ids[start : start + batch_size]
        costs = -(queries[start : start + batch_size] @ vectors.T)
        if dtype is object:
            costs = costs.clip(1 - 2**63, 2**63 - 1).astype(np.int64)
        # Select one extra candidate, since a query may match itself.
        is_selected = _smallest_k_mask(costs, count + 1) & (ids[:, None] != vec_ids)
        row_idx, col_idx = np.nonzero(is_selected)
        selected_costs = costs[row_idx, col_idx].astype(
            np.int64 if is_integral else float
        )
        entries = pa.StructArray.from_arrays(
            [selected_costs, vec_ids[col_idx]], fields=entry_type.fields
        )
        offsets = np.searchsorted(row_idx, np.arange(len(ids) + 1)).astype(np.int32)
        matches = pa.ListArray.from_arrays(offsets, entries)
        results.append(
            pa.table(
                [ids, pa.repeat(shard["shard"][0], len(ids)), matches], schema=schema
            )
        )
    return pa.concat_tables(results)


def _to_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and a matrix of the first `dim` components of their vectors."""
    vectors = pc.list_slice(table["vector"], 0, max(dim, 1))
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(table), max(dim, 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    ids = table["vec_id"].to_numpy()
    distinct_ids, row_idx = np.unique(ids, return_index=True)
    if len(distinct_ids) < len(ids):
        descending_order = np.lexsort(matrix.T[::-1])[::-1]
        row_idx = descending_order[
            np.unique(ids[descending_order], return_index=True)[1]
        ]
    return distinct_ids, matrix[row_idx]


def _smallest_k_mask(costs: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of each row's `count` smallest costs without sorting. Ties go to the leftmost."""
    if costs.shape[1] <= count:
        return np.ones(costs.shape, bool)
    cutoff = np.partition(costs, count - 1, axis=1)[:, count - 1, None]
    is_below = costs < cutoff
    is_tied = costs == cutoff
    remaining_slots = count - is_below.sum(axis=1, keepdims=True)
    return is_below | is_tied & (
        is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots
    )
