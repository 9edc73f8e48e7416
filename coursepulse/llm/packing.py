"""Vector bin packing of examples into training sequences.

A sequence is a bin with limits on tokens, segments and loss tokens. It is filled using the
dot-product heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011): among the
pieces that fit, choose the one whose demand has the largest dot product with the remaining capacity.

Examples are hash-partitioned into pools of a few thousand, and each pool is encoded and packed in
one call. This mixes the sources and makes the sequences independent of the input partitioning.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.arrays import Ragged, from_binary, lengths_to_offsets
from coursepulse.llm.encoding import Encoder, broadcast_encoder, tokenizer_path
from coursepulse.llm.tasks import (
    MEGABYTE,
    estimate_group_count,
    read_table,
    to_spark_schema,
    sanitize_text,
)

POOL_BYTES = 4 * MEGABYTE
EOS_TOKEN_ID = 1
TURNS_PER_EXAMPLE = 256

# Every placement scans the whole pool, so a minimum size per example bounds its row count.
_MIN_EXAMPLE_BYTES = 1024


class SequenceLimits(NamedTuple):
    """Capacity limits of a single sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


class Placement(NamedTuple):
    """Assignment of a pool's token range [`start`, `end`) to `offset` in `sequence`."""

    start: int
    end: int
    sequence: int
    offset: int


_PIECES_SCHEMA = pa.schema(
    {
        "example_id": pa.int64(),
        "excerpt": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "example_tokens": pa.int64(),
        "loss_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
        "loss_mask": pa.binary(),
    }
)


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    limits: SequenceLimits = SequenceLimits(),
    eos_token_id: int = EOS_TOKEN_ID,
    min_cut: int | None = None,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack rows of `example_id`, `excerpt` and `parts`, an array of (`text`, `bears_loss`).

    Each part is encoded and terminated with `eos_token_id`; null text is treated as empty. An
    example is split if it exceeds the sequence limits. With `min_cut`, examples are also split to
    fill gaps of at least that many tokens. Duplicate rows are packed as separate examples.

    Returns one row per piece: its example, `start` within the example, `length`, `example_tokens`,
    `loss_tokens`, `sequence_id`, `offset` within the sequence, `ids` (little-endian, four bytes per
    token) and `loss_mask` (one byte per token).
    """
    if min(limits) < 1 or (min_cut is not None and min_cut < 1):
        raise ValueError("the limits and min_cut must be at least 1")
    get_encoder = broadcast_encoder(examples.sparkSession, tokenizer_file)
    sizes = F.transform(
        "parts", lambda part: F.coalesce(F.octet_length(part["text"]), F.lit(0))
    )
    size = F.greatest(
        F.reduce(sizes, F.lit(0), lambda acc, x: acc + x), F.lit(_MIN_EXAMPLE_BYTES)
    )
    num_pools = estimate_group_count(examples, size, pool_bytes)
    # Include the content in the key so rows with equal ids sort the same way on task retries.
    key = F.xxhash64("example_id", "excerpt", "parts")
    keyed = examples.select("example_id", "excerpt", "parts", key.alias("key"))

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _pack_pool(
            pool.sort_by("key"), get_encoder(), limits, eos_token_id, min_cut
        )

    pooled = keyed.withColumn("pool", F.pmod("key", F.lit(num_pools))).groupBy("pool")
    return pooled.applyInArrow(pack_pool, to_spark_schema(_PIECES_SCHEMA))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    limits: SequenceLimits = SequenceLimits(),
    min_cut: int = 8,
) -> DataFrame:
    """Pack each `doc_id` and `text` as an example in which every token contributes to the loss."""
    examples = docs.select(
        F.col("doc_id").alias("example_id"),
        F.lit(0).alias("excerpt"),
        F.array(_build_part(F.lit(True))).alias("parts"),
    )
    pieces = pack_examples(examples, tokenizer_file, limits, min_cut=min_cut).drop(
        "excerpt"
    )
    return pieces.withColumnsRenamed(
        {"example_id": "doc_id", "example_tokens": "doc_tokens"}
    )


def pack_conversations(
    turns: DataFrame,
    tokenizer_file: str,
    limits: SequenceLimits = SequenceLimits(segments=32, loss_tokens=1536),
    trained_role: str = "assistant",
) -> DataFrame:
    """Pack chat turns (`conv_id`, `turn`, `role`, `text`), with loss only on `trained_role`.

    A conversation stays whole if it fits in a sequence. Very long ones are first split into
    excerpts by turn number, so no task has to collect all their turns. Rows are deduplicated. A
    turn with a null `conv_id` or `turn` becomes its own excerpt.
    """
    has_turn_key = F.isnotnull("conv_id") & F.isnotnull("turn")
    excerpt = F.when(has_turn_key, F.floor(F.col("turn") / TURNS_PER_EXAMPLE))
    excerpt = excerpt.otherwise(F.xxhash64("turn", "role", "text"))
    turn = F.struct(
        "turn",
        "role",
        _build_part(F.col("role").eqNullSafe(trained_role)).alias("part"),
    )
    examples = turns.groupBy(
        F.col("conv_id").alias("example_id"), excerpt.alias("excerpt")
    ).agg(F.sort_array(F.collect_set(turn))["part"].alias("parts"))
    pieces = pack_examples(examples, tokenizer_file, limits)
    return pieces.withColumnRenamed("example_id", "conv_id")


def build_piece_manifest(pieces: DataFrame) -> DataFrame:
    """Return the pieces from `pack_documents` with a checksum in place of their token ids."""
    crc = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of 2,048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return build_piece_manifest(
        pack_documents(docs, tokenizer_path("word_bpe_49k.json"))
    )


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's position in sequences with token, segment and loss limits."""
    turns = read_table(spark, data_dir, "conversations")
    pieces = pack_conversations(turns, tokenizer_path("word_bpe_49k.json"))
    checksums = {f"{name}_crc32": F.crc32(name) for name in ("ids", "loss_mask")}
    return pieces.withColumns(checksums).drop("ids", "loss_mask")


def place(
    example_offsets: np.ndarray,
    loss_cumsum: np.ndarray,
    limits: SequenceLimits,
    min_cut: int | None,
) -> Iterator[Placement]:
    """Yield placements for the examples delimited by `example_offsets`, one sequence at a time.

    `loss_cumsum` holds the number of loss tokens before each position.
    """

    def find_max_end(start: int, tokens: int, loss_tokens: int) -> int:
        """Return the largest end offset within these limits for a piece beginning at `start`."""
        max_loss = loss_cumsum[start] + loss_tokens
        return start + np.searchsorted(
            loss_cumsum[start + 1 :][:tokens], max_loss, side="right"
        )

    def compute_demand(start, end) -> np.ndarray:
        return np.array(
            [end - start, end > start, loss_cumsum[end] - loss_cumsum[start]]
        )

    splits = [0]
    for end in example_offsets[1:].tolist():
        while splits[-1] < end:
            splits.append(
                min(end, find_max_end(splits[-1], limits.tokens, limits.loss_tokens))
            )
    starts = np.array(splits[:-1], int)
    ends = np.array(splits[1:], int)
    demands = compute_demand(starts, ends).astype(float)
    capacity = np.array(limits)
    # Normalize each dimension by its limit, and weight it by its scarcity in this pool.
    weights = demands.sum(axis=1) / capacity.astype(float) ** 3

    pending = np.ones(len(starts), bool)
    sequence = 0
    remaining = capacity
    while pending.any():
        scores = (weights * remaining) @ demands
        fits = pending & (demands <= remaining[:, None]).all(axis=0)
        best = np.argmax(scores * (fits if fits.any() else pending))
        start, end = starts[best], ends[best]
        if not fits[best]:
            end = find_max_end(start, remaining[0], remaining[2])
            if min_cut is None or remaining[1] == 0 or end - start < min_cut:
                sequence, remaining = sequence + 1, capacity
                continue
        yield Placement(start, end, sequence, limits.tokens - remaining[0])
        remaining = remaining - compute_demand(start, end)
        starts[best], pending[best] = end, end < ends[best]
        demands[:, best] = compute_demand(end, ends[best])


def _build_part(include_in_loss: Column) -> Column:
    return F.struct(sanitize_text().alias("text"), include_in_loss.alias("bears_loss"))


def _pack_pool(
    pool: pa.Table,
    encoder: Encoder,
    limits: SequenceLimits,
    eos_token_id: int,
    min_cut: int | None,
) -> pa.Table:
    parts = pc.list_flatten(pool["parts"])
    if len(parts) == 0:
        return _PIECES_SCHEMA.empty_table()
    encoded = encoder.encode(from_binary(pc.struct_field(parts, "text")))
    token_ids = np.insert(encoded.values, encoded.offsets[1:], eos_token_id)
    include_in_loss = pc.struct_field(parts, "bears_loss").fill_null(False).to_numpy()
    loss_mask = np.repeat(include_in_loss, encoded.lengths + 1)
    part_counts = pc.list_value_length(pool["parts"]).fill_null(0).to_numpy()
    example_offsets = lengths_to_offsets(encoded.lengths + 1)[
        lengths_to_offsets(part_counts)
    ]
    loss_cumsum = lengths_to_offsets(loss_mask)

    start, end, sequence, offset = np.array(
        list(place(example_offsets, loss_cumsum, limits, min_cut))
    ).T
    example_idx = Ragged(token_ids, example_offsets).rows_at(start)
    columns = [
        pool["example_id"].take(example_idx),
        pool["excerpt"].take(example_idx),
        start - example_offsets[example_idx],
        end - start,
        np.diff(example_offsets)[example_idx],
        loss_cumsum[end] - loss_cumsum[start],
        pool["pool"][0].as_py() << 32 | sequence,
        offset,
        [token_ids[low:high].tobytes() for low, high in zip(start, end)],
        [loss_mask[low:high].tobytes() for low, high in zip(start, end)],
    ]
    return pa.table(columns, schema=_PIECES_SCHEMA)
