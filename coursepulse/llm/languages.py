"""Language identification: predict the language whose PPM model gives the shortest code length."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.arrays import from_binary
from coursepulse.llm.ppm import MAX_ORDER, ContextTree, iter_ngrams
from coursepulse.llm.ppm_terms import ModelTerms, compute_model_terms
from coursepulse.llm.tasks import MEGABYTE, read_table, to_spark_schema, make_text_udf
from coursepulse.operators.groups import aggregate_by_group
from coursepulse.sources.folders import checkpoint_to_shared_storage

UNDETERMINED = "und"
MAX_MODEL_NGRAMS = 5_000_000

_BITS, _DIGEST = "_language_bits", "_text_digest"
_NGRAM_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "gram": pa.int64(), "count": pa.int64()}
)
_PREDICTION_SCHEMA = pa.schema(
    {"lang": pa.string(), "score": pa.float64(), "bits_per_byte": pa.float64()}
)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models, each a frozen context tree or one partition of its model terms."""

    trees: dict[str, ContextTree | ModelTerms]
    order: int

    @property
    def languages(self) -> list[str]:
        return list(self.trees)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return total code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams in iter_ngrams(from_binary(texts), self.order):
            dict_encoded = pa.array(ngrams.values).dictionary_encode()
            unique_ngrams = dict_encoded.dictionary.to_numpy()
            ngram_indices = dict_encoded.indices.to_numpy().astype(int)
            nonempty_rows = np.flatnonzero(ngrams.lengths)
            for lang_idx, tree in enumerate(self.trees.values()):
                bits_per_byte = tree.code_lengths(unique_ngrams)[ngram_indices]
                bits[nonempty_rows, lang_idx] += np.add.reduceat(
                    bits_per_byte, ngrams.offsets[nonempty_rows]
                )
        return bits


@dataclass(frozen=True)
class PartitionedModels:
    """Models that are too large for a single broadcast. Their terms stay on shared storage."""

    languages: list[str]
    terms: DataFrame
    part_count: int
    order: int

    def parts(self) -> Iterator[LanguageModels]:
        """Yield size-bounded model partitions whose code lengths sum to those of the full models."""
        partition_expr = F.pmod(F.xxhash64("key"), F.lit(self.part_count))
        for partition_id in range(self.part_count):
            table = self.terms.where(partition_expr == partition_id).toArrow()
            trees = {}
            for lang in self.languages:
                lang_terms = table.filter(pc.equal(table["lang"], lang))
                trees[lang] = ModelTerms(
                    lang_terms["key"].to_numpy(),
                    lang_terms["bits"].to_numpy(),
                    self.order,
                )
            yield LanguageModels(trees, self.order)


Models = LanguageModels | PartitionedModels


def train_language_models(
    docs: DataFrame, order: int = 3, ngrams_per_partition: int = MAX_MODEL_NGRAMS
) -> Models:
    """Train a PPM model per `lang` by counting contexts of up to `order` bytes in labelled `text`.

    No n-grams are pruned. Models with more than `ngrams_per_partition` n-grams in total are applied
    in partitions of about that size. This scans the texts once per partition, with the same results.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    labelled_docs = docs.select("lang", "text").dropna()
    partial_counts = labelled_docs.mapInArrow(
        partial(_count_ngrams, order), to_spark_schema(_NGRAM_COUNTS_SCHEMA)
    )
    counts = checkpoint_to_shared_storage(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    if counts.count() > ngrams_per_partition:
        languages = sorted(
            row.lang for row in counts.select("lang").distinct().collect()
        )
        terms = checkpoint_to_shared_storage(compute_model_terms(counts, order))
        return PartitionedModels(
            languages, terms, math.ceil(terms.count() / ngrams_per_partition), order
        )

    table, trees = counts.toArrow(), {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_counts = table.filter(pc.equal(table["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageModels(trees, order)


def identify_languages(docs: DataFrame, models: Models) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte`, replacing any columns with those names.

    The score is the best language's likelihood normalized over all models; ties are broken
    alphabetically. Null texts and texts without letters get `und` with score 0, as do all texts if
    no language model was trained.
    """
    prepared_docs, prediction_cols = _build_prediction_columns(docs, models)
    return prepared_docs.withColumns(prediction_cols).drop(_BITS)


def keep_identified(
    docs: DataFrame,
    models: Models,
    min_score: float = 0.9,
    max_bits_per_byte: float = 8,
) -> DataFrame:
    """Keep rows whose language prediction satisfies both `min_score` and `max_bits_per_byte`."""
    prepared_docs, prediction_cols = _build_prediction_columns(docs, models)
    is_confident = prediction_cols["score"] >= min_score
    return prepared_docs.where(
        is_confident & (prediction_cols["bits_per_byte"] <= max_bits_per_byte)
    ).drop(_BITS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    predictions = identify_languages(
        docs, train_language_models(docs.where("not held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def _count_ngrams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = from_binary(batch["text"].filter(pc.equal(batch["lang"], lang)))
            for ngrams in iter_ngrams(texts, order):
                unique_ngrams, counts = pc.value_counts(ngrams.values).flatten()
                columns = [pa.repeat(lang, len(counts)), unique_ngrams, counts]
                yield pa.record_batch(columns, schema=_NGRAM_COUNTS_SCHEMA)


def _build_prediction_columns(
    docs: DataFrame, models: Models
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the documents with any required helper columns, and the prediction expressions."""
    prediction = F.lit(None).cast(to_spark_schema(_PREDICTION_SCHEMA))
    if isinstance(models, PartitionedModels):
        docs = _with_code_lengths(docs, models)
        prediction = _predict_from_code_lengths(models.languages)
    elif models.trees:
        prediction = make_text_udf(
            partial(_predict_languages, models), _PREDICTION_SCHEMA, 4 * MEGABYTE
        )(F.col("text"))
    prediction = F.when(F.col("text").rlike(r"\p{L}"), prediction)
    return docs, {
        "lang_pred": F.coalesce(prediction["lang"], F.lit(UNDETERMINED)),
        "score": F.coalesce(prediction["score"], F.lit(0.0)),
        "bits_per_byte": prediction["bits_per_byte"],
    }


def _with_code_lengths(docs: DataFrame, models: PartitionedModels) -> DataFrame:
    """Add each text's code length per language. A task holds one model partition at a time."""
    schema = pa.schema(
        {f"bits_{lang_idx}": pa.float64() for lang_idx in range(len(models.languages))}
    )
    keyed_docs = docs.withColumn(_DIGEST, F.unhex(F.sha2("text", 256)))
    partial_results = []
    for partition in models.parts():
        code_lengths_udf = make_text_udf(
            partial(_code_lengths_by_language, partition), schema, 4 * MEGABYTE
        )
        partial_lengths = keyed_docs.select(
            _DIGEST, code_lengths_udf(F.col("text")).alias("bits")
        ).select(_DIGEST, "bits.*")
        partial_results.append(
            checkpoint_to_shared_storage(partial_lengths.dropDuplicates([_DIGEST]))
        )
    aggregations = {_BITS: F.array(*map(F.sum, schema.names))}
    totals = aggregate_by_group(
        reduce(DataFrame.union, partial_results), [_DIGEST], **aggregations
    )
    return keyed_docs.join(totals, _DIGEST, "left").drop(_DIGEST)


def _code_lengths_by_language(models: LanguageModels, texts: pa.Array) -> list:
    return list(models.code_lengths(texts).T)


def _predict_from_code_lengths(languages: list[str]) -> Column:
    min_bits = F.array_min(_BITS)
    normalizer = F.aggregate(
        _BITS, F.lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
    )
    return F.struct(
        F.get(
            F.lit(languages), (F.array_position(_BITS, min_bits) - 1).cast("int")
        ).alias("lang"),
        (1 / normalizer).alias("score"),
        (min_bits / F.greatest(F.octet_length("text"), F.lit(1))).alias(
            "bits_per_byte"
        ),
    )


def _predict_languages(models: LanguageModels, texts: pa.Array) -> list:
    bits = models.code_lengths(texts)
    min_bits = bits.min(axis=1)
    score = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
    byte_lengths = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 1)
    return [
        pa.array(list(models.trees)).take(bits.argmin(axis=1)),
        score,
        min_bits / byte_lengths,
    ]
