import random
import re
from pathlib import Path

from pyspark.sql import functions as F

from coursepulse.llm.sharding import (
    HASH_BITS,
    assign_shards,
    document_shards,
    key_hash,
    write_shards,
)
from tests.llm.corpora import documents, get_final_plan


def reference_shard_assignments(rows, max_bytes, shard=1):
    """Map each hash to its shard, given rows of (hash, size in bytes)."""
    if sum(size for _, size in rows) <= max_bytes or len(dict(rows)) == 1:
        return dict.fromkeys(dict(rows), shard)
    shift = HASH_BITS - shard.bit_length()
    low, high = ([row for row in rows if row[0] >> shift & 1 == bit] for bit in (0, 1))
    return reference_shard_assignments(
        low, max_bytes, 2 * shard
    ) | reference_shard_assignments(high, max_bytes, 2 * shard + 1)


def test_only_oversized_buckets_split(spark):
    rng = random.Random(1)
    rows = [(doc_id, "é" * rng.choice([1, 20, 300, 450])) for doc_id in range(400)]
    rows += [
        (400, None),
        (401, ""),
        (402, "x" * 500_000),
        (None, "a"),
        *[(403, "x" * 90)] * 200,
    ]
    docs = documents(spark, rows).withColumns(
        {"shard": F.lit("old"), "entry": F.lit("kept")}
    )
    sharded = assign_shards(docs, 1000)
    assert sharded.columns == ["doc_id", "text", "entry", "shard"]
    actual = sharded.withColumn("hash", key_hash(["doc_id"])).collect()
    sizes = [(row.hash, len((row.text or "").encode())) for row in actual]
    assert len(actual) == len(rows)
    assert {row.hash: row.shard for row in actual} == reference_shard_assignments(
        sizes, 1000
    )


def test_adding_rows_only_splits_shards_and_writes_one_file_per_shard(spark, tmp_path):
    rows = [(doc_id, "x" * 100) for doc_id in range(330)]
    before = dict(
        assign_shards(documents(spark, rows[:300]), 2000).drop("text").collect()
    )
    written = write_shards(
        assign_shards(documents(spark, rows), 2000), str(tmp_path / "shards")
    )
    after = dict(written.drop("text").collect())
    assert all(
        bin(after[doc_id]).startswith(bin(shard)) for doc_id, shard in before.items()
    )
    assert sum(after[doc_id] == shard for doc_id, shard in before.items()) > 150
    assert len(list(Path(tmp_path).rglob("*.parquet"))) == len(set(after.values()))


def test_texts_are_neither_shuffled_nor_sent_to_python(spark, sample_dir):
    sharded = assign_shards(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), 100_000
    )
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", get_final_plan(sharded)
    )


def test_every_sample_document_is_written(spark, sample_dir, sample_texts):
    actual = document_shards(spark, sample_dir).select("doc_id", "n_bytes").collect()
    assert sorted(actual) == [
        (doc_id, len(text.encode())) for doc_id, text in sample_texts
    ]


def test_empty_table(spark, tmp_path):
    assert write_shards(
        assign_shards(documents(spark, [])), str(tmp_path / "none")
    ).isEmpty()
