"""Additive decomposition of the models in `ppm`, for models too large for one machine.

Each known context of a byte adds its escape cost. Each known n-gram cancels that escape cost and
replaces the next lower-order n-gram's code length with its own. The terms sum to the byte's code
length, so they can be partitioned arbitrarily and applied one shard at a time.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.arrays import find
from coursepulse.llm.ppm import MAX_ORDER
from coursepulse.sources.folders import checkpoint_to_shared_storage

# A key's most significant byte is twice the context length, plus one for an n-gram term.
_TERM_KIND_STRIDE = 256 ** (MAX_ORDER + 1)


class ModelTerms:
    """A shard of one model's terms."""

    def __init__(self, keys: np.ndarray, bits: np.ndarray, order: int):
        sort_idx = np.argsort(keys)
        self._keys = keys[sort_idx]
        self._bits = bits[sort_idx]
        self._order = order

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return this shard's contribution to the code length of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        for length in range(self._order + 1):
            suffixes = ngrams % 256 ** (length + 1)
            for kind, values in enumerate((suffixes >> 8, suffixes), 2 * length):
                found, idx = find(self._keys, kind * _TERM_KIND_STRIDE + values)
                bits[found] += self._bits[idx]
        return bits


def compute_model_terms(counts: DataFrame, order: int) -> DataFrame:
    """Compute all terms (`key`, `bits`) per `lang` from each highest-order `gram` and `count`."""
    length = F.col("length")
    weight = F.col("weight")
    num_successors = F.col("followers")
    levels = counts.withColumn("length", F.explode(F.sequence(F.lit(0), F.lit(order))))
    by_suffix = levels.groupBy(
        "lang", "length", _last_bytes("gram", length + 1).alias("gram")
    )
    ngrams = checkpoint_to_shared_storage(by_suffix.agg(F.sum("count").alias("count")))
    ngrams = _with_lower_order(ngrams, "gram", length, "count")
    ngrams = ngrams.withColumn("context", F.shiftright("gram", 8))

    context_key = ["lang", "length", "context"]
    contexts = ngrams.groupBy(*context_key).agg(
        F.count("*").alias("followers"),
        F.sum(F.col("count") + 1).alias("weight"),
        F.sum("shorter_count").alias("offered"),
    )
    contexts = _with_lower_order(
        checkpoint_to_shared_storage(contexts), "context", length - 1, "weight"
    )

    excluded_prob = F.coalesce(F.col("offered") / F.col("shorter_weight"), F.lit(0))
    escape_bits = F.log2(weight / num_successors) + F.log2(1 - excluded_prob)
    unseen_bits = F.when(
        length == 0, F.log2(F.greatest(256 - num_successors, F.lit(1)))
    ).otherwise(0)
    lower_order_bits = F.coalesce(
        F.log2(F.col("shorter_weight") / F.col("shorter_count")), unseen_bits
    )
    ngram_bits = F.log2(weight / F.col("count")) - lower_order_bits - escape_bits

    def select_terms(
        df: DataFrame, kind: Column, value_col: str, bits: Column
    ) -> DataFrame:
        return df.select(
            "lang",
            (kind * _TERM_KIND_STRIDE + F.col(value_col)).alias("key"),
            bits.alias("bits"),
        )

    context_terms = select_terms(
        contexts, 2 * length, "context", escape_bits + unseen_bits
    )
    return context_terms.union(
        select_terms(
            ngrams.join(contexts, context_key), 2 * length + 1, "gram", ngram_bits
        )
    )


def _with_lower_order(
    df: DataFrame, key_col: str, suffix_length: Column, value_col: str
) -> DataFrame:
    """Add `shorter_<value_col>` from the next lower-order row, whose key omits the first byte."""
    lower_order = df.select(
        "lang",
        (F.col("length") + 1).alias("length"),
        F.col(key_col).alias("suffix"),
        F.col(value_col).alias(f"shorter_{value_col}"),
    )
    df = df.withColumn("suffix", _last_bytes(key_col, suffix_length))
    return df.join(lower_order, ["lang", "length", "suffix"], "left").drop("suffix")


def _last_bytes(col_name: str, num_bytes: Column) -> Column:
    return F.col(col_name) % F.call_function(
        "shiftleft", F.lit(1).cast("long"), 8 * num_bytes
    )
