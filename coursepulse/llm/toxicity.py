"""Multi-label toxicity classification with a classifier chain (Read et al., 2009).

Each category has a logistic regression on its associated words and on the probabilities of the
preceding categories. Training uses out-of-fold probabilities, so that later classifiers learn how
reliable the earlier ones are on unseen data.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.arrays import Ragged, from_binary, run_offsets
from coursepulse.llm.sparse import Sparse
from coursepulse.llm.tasks import (
    read_table,
    to_spark_schema,
    make_text_udf,
    sanitize_text,
)
from coursepulse.llm.words import (
    tokenize_alphanumeric,
    shingle_sets,
    tokenize_with_stems,
)
from coursepulse.operators.groups import first_per_group
from coursepulse.operators.joins import broadcast_if_small
from coursepulse.session import run_in_parallel
from coursepulse.sources.folders import checkpoint_to_shared_storage

# Keywords used to assign categories to texts that are labelled only as toxic.
CATEGORY_KEYWORDS = {
    "insult": ("clown", "fool", "idiot", "imbecile", "loser", "moron", "stupid"),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}

# Word prefixes of these lengths are also tokens, so that inflected forms share features.
STEM_BYTES = (5, 7)

# Critical value of the G statistic at p = 0.001.
_G_TEST_THRESHOLD = 10.83

_TERM_TYPE = pa.struct({"word": pa.int64(), "count": pa.int32()})
_BAG_OF_WORDS_SCHEMA = pa.schema({"family": pa.int64(), "terms": pa.list_(_TERM_TYPE)})
_FEATURE_ROW_SCHEMA = pa.schema(
    {"family": pa.int64(), "columns": pa.binary(), "values": pa.binary()}
)


class CategoryClassifier(NamedTuple):
    """One category's weights for its vocabulary `columns`, the preceding categories and a bias."""

    columns: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class ClassifierChain:
    """A shared vocabulary of word hashes and the per-category classifiers in chain order."""

    vocabulary: np.ndarray
    links: dict[str, CategoryClassifier]

    def probabilities(self, texts: pa.Array) -> list[np.ndarray]:
        words = tokenize_with_stems(texts, STEM_BYTES)
        ones = np.ones(len(words.values))
        features = _extract_features(
            self.vocabulary, len(texts), words.row_numbers(), words.values, ones
        )
        probs = []
        for classifier in self.links.values():
            probs.append(
                _sigmoid(
                    _build_inputs(features, classifier.columns, probs)
                    @ classifier.weights
                )
            )
        return probs


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int = 20_000
) -> DataFrame:
    """Sample at most `max_rows` label rows by hash and join their `text` on `doc_id`."""
    sample_df = (
        labels_df.drop("text").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    return docs_df.select("doc_id", "text").join(
        broadcast_if_small(sample_df, max_rows), "doc_id"
    )


def with_keyword_categories(
    labelled_df: DataFrame, keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS
) -> DataFrame:
    """Add a label per category, true for `toxic` texts that contain one of its keywords."""
    words = F.split(F.lower(sanitize_text()), r"[^\p{L}\p{N}]+")
    is_toxic = F.col("toxic").cast("boolean")
    return labelled_df.withColumns(
        {
            name: is_toxic & F.arrays_overlap(words, F.lit(list(terms)))
            for name, terms in keywords.items()
        }
    )


def train_classifier_chain(
    labelled_df: DataFrame,
    categories: Sequence[str],
    max_rows: int = 20_000,
    num_folds: int = 5,
    ridge: float = 0.1,
) -> ClassifierChain:
    """Train one classifier per category, in the given order, from `text` and 0/1 label columns.

    Drops rows with a null label, deduplicates texts and samples at most `max_rows` rows by hash.
    Spark selects all words that are significant for a category. Their counts stay on the executors,
    where a category's fits run in parallel, each in one task that holds the whole sample's counts.
    A category with no positive examples is never predicted.
    """
    labels = F.array(*[F.col(name).cast("boolean").cast("int") for name in categories])
    valid_df = labelled_df.dropna(subset=list(categories))
    bag_of_words = make_text_udf(_build_bags_of_words, _BAG_OF_WORDS_SCHEMA)(
        sanitize_text()
    )
    bags_df = valid_df.select(bag_of_words.alias("bag"), labels.alias("labels")).select(
        "bag.*", "labels"
    )
    deduped_df = checkpoint_to_shared_storage(
        first_per_group(bags_df, ["family"], [F.xxhash64("terms", "labels")])
    )
    sample_keys_df = (
        deduped_df.select("family").orderBy(F.xxhash64("family")).limit(max_rows)
    )
    sample_df = deduped_df.join(
        broadcast_if_small(checkpoint_to_shared_storage(sample_keys_df), max_rows),
        "family",
    )

    significant_words = _select_significant_words(sample_df, len(categories)).toArrow()
    vocabulary, word_indices = np.unique(
        significant_words["word"].to_numpy(), return_inverse=True
    )
    features_df = checkpoint_to_shared_storage(
        _build_feature_rows(sample_df, vocabulary)
    )
    label_table = sample_df.select("family", "labels").toArrow().sort_by("family")
    families = label_table["family"].to_numpy()
    targets = (
        pc.list_flatten(label_table["labels"]).to_numpy().reshape(-1, len(categories))
    )

    fold = families % num_folds
    classifiers, out_of_fold_probs = {}, []
    for i, (name, target) in enumerate(zip(categories, targets.T)):
        columns = np.sort(word_indices[significant_words["category"].to_numpy() == i])
        build_inputs = partial(
            _stack_inputs, families, len(vocabulary), columns, out_of_fold_probs
        )
        fit_fns = [partial(fit_logistic, target=target, ridge=ridge)]
        if i < len(categories) - 1:
            predict = partial(
                predict_out_of_fold, target=target, fold=fold, ridge=ridge
            )
            fit_fns += [partial(predict, only=held_out) for held_out in np.unique(fold)]
        jobs = [
            partial(_fit_on_executor, features_df, build_inputs, fit) for fit in fit_fns
        ]
        weights, *fold_probs = run_in_parallel(labelled_df.sparkSession, jobs)
        classifiers[name] = CategoryClassifier(columns, weights)
        out_of_fold_probs = [
            *out_of_fold_probs,
            sum(fold_probs, np.zeros(len(families))),
        ]
    return ClassifierChain(vocabulary, classifiers)


def score_toxicity(docs_df: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add or replace `<category>_score` columns in [0, 1]. Null text is treated as empty."""
    schema = pa.schema({f"{name}_score": pa.float64() for name in chain.links})
    scores = make_text_udf(chain.probabilities, schema)(sanitize_text())
    return docs_df.withColumns({name: scores[name] for name in schema.names})


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `toxic` flag and its toxicity, insult and contempt scores."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels_df = read_table(spark, data_dir, "labels").select("doc_id", "toxic").dropna()
    labelled_df = with_keyword_categories(sample_labelled_documents(docs_df, labels_df))
    scored_df = score_toxicity(
        docs_df, train_classifier_chain(labelled_df, [*CATEGORY_KEYWORDS, "toxic"])
    )
    score_cols = [f"{name}_score" for name in CATEGORY_KEYWORDS]
    is_toxic = (F.col("toxic_score") > 0.5).alias("toxic")
    return scored_df.select("doc_id", is_toxic, "toxic_score", *score_cols)


def fit_logistic(
    inputs: Sparse | np.ndarray, target: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit a ridge-penalised logistic regression by Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.logaddexp(0, logits) - target * logits
        ).sum() + ridge * weights @ weights / 2

    weights, squared_inputs = np.zeros(inputs.shape[1]), (inputs**2).T
    while True:
        probs = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (probs - target) + ridge * weights
        variances = probs * (1 - probs)
        step = _newton_step(
            inputs, variances, ridge, gradient, squared_inputs @ variances + ridge
        )
        if step @ gradient < 1e-4:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step


def predict_out_of_fold(
    inputs: Sparse | np.ndarray,
    target: np.ndarray,
    fold: np.ndarray,
    ridge: float,
    only: int | None = None,
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the other folds.

    If `only` is set, just that fold is predicted and all other rows get 0.
    """
    probs = np.zeros(len(target))
    for held_out in np.unique(fold if only is None else only)[:, None] == fold:
        weights = fit_logistic(inputs[~held_out], target[~held_out], ridge)
        probs[held_out] = _sigmoid(inputs[held_out] @ weights)
    return probs


def _newton_step(
    inputs: Sparse | np.ndarray,
    variances: np.ndarray,
    ridge: float,
    gradient: np.ndarray,
    hessian_diag: np.ndarray,
) -> np.ndarray:
    """Solve for the step by preconditioned conjugate gradients, without forming the Hessian."""
    step = np.zeros(len(gradient))
    residual = gradient
    direction = gradient / hessian_diag
    error = initial_error = residual @ direction
    while error > 1e-2 * initial_error:
        hessian_product = (
            inputs.T @ (variances * (inputs @ direction)) + ridge * direction
        )
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        error, prev_error = residual @ (residual / hessian_diag), error
        direction = residual / hessian_diag + error / prev_error * direction
    return step


def _build_bags_of_words(texts: pa.Array) -> list:
    """Return each text's MinHash, which near-duplicates usually share, and its word counts."""
    words = tokenize_with_stems(texts, STEM_BYTES)
    shingles = shingle_sets(tokenize_alphanumeric(texts), 8)
    min_hashes = [shingles.row(i)[:1].sum() for i in range(len(texts))]
    for i in range(len(texts)):
        words.row(i).sort()
    runs = run_offsets(words.values, words.row_numbers())
    fields = [words.values[runs[:-1]].view(np.int64), np.diff(runs).astype(np.int32)]
    terms = pa.StructArray.from_arrays(fields, fields=_TERM_TYPE.fields)
    term_lists = Ragged(terms, np.searchsorted(runs, words.offsets)).to_lists()
    return [np.array(min_hashes, np.uint64).view(np.int64), term_lists]


def _select_significant_words(sample_df: DataFrame, num_categories: int) -> DataFrame:
    """Select the words that are over-represented for each `category` index, using a G-test."""
    positive_counts = F.array(
        *[F.sum(F.col("labels")[i]) for i in range(num_categories)]
    )
    total, category_totals = sample_df.agg(F.count("*"), positive_counts).first()
    by_word = sample_df.select(F.explode("terms.word").alias("word"), "labels").groupBy(
        "word"
    )
    counts_df = by_word.agg(
        F.count("*").alias("texts"), positive_counts.alias("positives")
    )
    pairs_df = counts_df.select(
        "word", "texts", F.posexplode("positives").alias("category", "both")
    )

    joint_count = F.col("both")
    doc_freq = F.col("texts")
    num_positive = F.lit([count or 0 for count in category_totals])[F.col("category")]

    def g_term(observed: Column, row_total: Column, column_total: Column) -> Column:
        ratio = observed * float(total) / (row_total * column_total)
        return F.when(observed > 0, 2 * observed * F.log(ratio)).otherwise(0)

    statistic = (
        g_term(joint_count, doc_freq, num_positive)
        + g_term(doc_freq - joint_count, doc_freq, total - num_positive)
        + g_term(num_positive - joint_count, total - doc_freq, num_positive)
        + g_term(
            total - doc_freq - num_positive + joint_count,
            total - doc_freq,
            total - num_positive,
        )
    )
    scored_df = pairs_df.where(
        joint_count * total > doc_freq * num_positive
    ).withColumn("statistic", statistic)
    return scored_df.where(F.col("statistic") >= _G_TEST_THRESHOLD).select(
        "category", "word"
    )


def _extract_features(
    vocabulary: np.ndarray,
    texts: int,
    row_indices: np.ndarray,
    words: np.ndarray,
    counts: np.ndarray,
) -> Sparse:
    """Build a sparse document-term matrix of log-scaled counts over the vocabulary."""
    col_indices = (
        pc.index_in(words.view(np.int64), pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    in_vocab = col_indices >= 0
    cells, inverse = np.unique(
        row_indices[in_vocab] * len(vocabulary) + col_indices[in_vocab],
        return_inverse=True,
    )
    log_counts = np.log2(1 + np.bincount(inverse, counts[in_vocab]))
    return Sparse(
        *np.divmod(cells, len(vocabulary)), log_counts, (texts, len(vocabulary))
    )


def _build_inputs(
    features: Sparse, columns: np.ndarray, earlier: list[np.ndarray]
) -> Sparse:
    num_texts, vocab_size = features.shape
    category_features = features.T[np.isin(np.arange(vocab_size), columns)].T
    return category_features.beside(np.column_stack([*earlier, np.ones(num_texts)]))


def _build_feature_rows(sample_df: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Return one row per `family`, with its features packed into binary `columns` and `values`."""

    def pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices = pc.list_parent_indices(batch["terms"]).to_numpy()
            words, counts = (
                field.to_numpy() for field in batch["terms"].flatten().flatten()
            )
            features = _extract_features(
                vocabulary, len(batch), row_indices, words, counts
            )
            offsets = np.searchsorted(features.rows, np.arange(len(batch) + 1))
            fields = (features.columns.astype(np.int32), features.values)
            packed = [Ragged(field, offsets).to_binary() for field in fields]
            yield pa.record_batch(
                [batch["family"], *packed], schema=_FEATURE_ROW_SCHEMA
            )

    return sample_df.select("family", "terms").mapInArrow(
        pack_features, to_spark_schema(_FEATURE_ROW_SCHEMA)
    )


def _stack_inputs(
    families: np.ndarray,
    words: int,
    columns: np.ndarray,
    earlier: list[np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Sparse:
    """Build a classifier's input matrix from feature rows in the order of the sorted `families`."""

    def build_block(batch: pa.RecordBatch) -> Sparse:
        indices = from_binary(batch["columns"], np.int32)
        values = from_binary(batch["values"], float)
        features = Sparse(
            indices.row_numbers(), indices.values, values.values, (len(batch), words)
        )
        row_indices = np.searchsorted(families, batch["family"].to_numpy())
        return _build_inputs(
            features, columns, [probs[row_indices] for probs in earlier]
        )

    return Sparse.stacked(
        map(build_block, batches), (len(families), len(columns) + len(earlier) + 1)
    )


def _fit_on_executor(
    features: DataFrame,
    inputs: Callable[[Iterator[pa.RecordBatch]], Sparse],
    fit: Callable[[Sparse], np.ndarray],
) -> np.ndarray:
    """Run a fit in one executor task, as it makes hundreds of passes over the bounded sample."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"value": fit(inputs(batches))})

    result_df = (
        features.coalesce(1)
        .sortWithinPartitions("family")
        .mapInArrow(fit_partition, "value double")
    )
    return result_df.toArrow()["value"].to_numpy()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
