"""URL filtering with allow/block rules, falling back to a trained model when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and the path. Parsing,
features, gradients and scores all use DataFrame functions, and inference needs no shuffle.
"""

import json
import string
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.sources.folders import checkpoint_to_shared_storage

ALLOW, BLOCK = "allow", "block"

NGRAM_LENGTHS = (3, 4, 5)
NUM_FEATURES = 1 << 14


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (ASCII-lowercased) and path after the first `://`, or two empty strings."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def train_url_model(
    labelled_df: DataFrame, max_rows: int = 20_000, steps: int = 30, ridge: float = 1e-4
) -> list[float]:
    """Fit weights that predict `blocked` from `url`, using gradient descent with momentum.

    Drops rows with nulls and samples at most `max_rows` distinct rows by hash. Class weights are
    balanced. With no training rows, all model weights are 0 and the model blocks nothing.
    """
    valid_df = (
        labelled_df.select("url", F.col("blocked").cast("double")).dropna().distinct()
    )
    sample_df = valid_df.orderBy(F.xxhash64("url", "blocked")).limit(max_rows)
    host, path = parse_host_and_path(F.col("url"))
    parsed_df = sample_df.select("blocked", host.alias("host"), path.alias("path"))
    train_df = checkpoint_to_shared_storage(
        parsed_df.select("blocked", _extract_features().alias("features"))
    ).coalesce(1)
    num_blocked, num_allowed = train_df.selectExpr(
        "count_if(blocked = 1)", "count_if(blocked = 0)"
    ).first()
    class_weight = 0.5 / F.when(F.col("blocked") == 1, max(num_blocked, 1)).otherwise(
        max(num_allowed, 1)
    )

    # Feature vectors have roughly unit norm, so the curvature of the loss is at most 1/4.
    learning_rate, momentum = 4.0, 0.9
    weights = [0.0] * NUM_FEATURES
    velocity = [0.0] * NUM_FEATURES
    for _ in range(steps):
        error = class_weight * (
            _predict_probability(F.col("features"), weights) - F.col("blocked")
        )
        errors_df = train_df.select(
            "features", (error / F.sqrt(F.size("features"))).alias("error")
        )
        feature_errors_df = errors_df.select(
            F.explode("features").alias("feature"), "error"
        )
        for feature, error_sum in (
            feature_errors_df.groupBy("feature").sum("error").collect()
        ):
            gradient = error_sum + ridge * weights[feature]
            velocity[feature] = momentum * velocity[feature] - learning_rate * gradient
            weights[feature] = round(weights[feature] + velocity[feature], 5)
    return weights


def classify_urls(
    pages_df: DataFrame,
    weights: Sequence[float],
    rules: Mapping[str, str],
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule`, `block_score` and `verdict` columns.

    A rule like "example.org/news/" matches a host, including its subdomains, and a path prefix.
    The longest rule matching `url` sets the verdict, with ties broken alphabetically. If none
    matches, `rule` is null and the URL is blocked when its score exceeds the threshold. A null URL
    has an empty host and path. Rules are embedded in the query plan as hash sets, so the cost per
    URL depends on the distinct host depths and path lengths rather than on the number of rules.
    """
    host, path = parse_host_and_path(F.col("url"))
    rules_by_verdict = _group_rules(rules, rules.get)
    rule_verdicts = [
        F.when(F.col("rule").isin(group), verdict)
        for verdict, group in rules_by_verdict.items()
    ]
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages_df.withColumns({"host": host, "path": path})
        .withColumns(
            {"rule": _match_longest_rule(rules), "block_score": _extract_features()}
        )
        .withColumn("block_score", _predict_probability(F.col("block_score"), weights))
        .withColumn("verdict", F.coalesce(*rule_verdicts, model_verdict))
    )


def _match_longest_rule(rules: Iterable[str]) -> Column:
    """Find the longest match. Only one rule per shape can match, so each shape is one hash lookup."""
    matches = []
    for (host_depth, path_length), group in _group_rules(rules, _rule_shape).items():
        domain = F.substring_index("host", ".", -host_depth)
        candidate = F.concat(domain, F.substring("path", 1, path_length))
        ranked = F.struct((-F.length(candidate)).alias("rank"), candidate.alias("rule"))
        matches.append(F.when(candidate.isin(group), ranked))
    return (
        F.array_min(F.array(*matches))["rule"]
        if matches
        else F.lit(None).cast("string")
    )


def _rule_shape(rule: str) -> tuple[int, int]:
    """Return the number of labels in the rule's host and the length of its path."""
    host = rule.partition("/")[0]
    return host.count(".") + 1, len(rule) - len(host)


def _group_rules(
    rules: Iterable[str], key: Callable[[str], Hashable]
) -> dict[Hashable, list[str]]:
    groups = defaultdict(list)
    for rule in rules:
        groups[key(rule)].append(rule)
    return groups


def _extract_features() -> Column:
    """Hash the n-grams of `host` and `path` to feature indices, prepending bias feature 0."""
    # Splitting once keeps the cost linear; each substring call would rescan from the start.
    characters = F.split(F.concat(F.lit("."), "host", "path", F.lit("/")), "")

    def hash_ngrams(chars: Column) -> Column:
        def hash_ngrams_at(_: Column, position: Column) -> Column:
            ngrams = [F.slice(chars, position + 1, length) for length in NGRAM_LENGTHS]
            return F.array(
                *[
                    F.pmod(F.hash(ngram), F.lit(NUM_FEATURES - 1)) + 1
                    for ngram in ngrams
                ]
            )

        return F.flatten(F.transform(chars, hash_ngrams_at))

    return F.array_prepend(F.transform(F.array(characters), hash_ngrams)[0], 0)


def _predict_probability(features: Column, weights: Sequence[float]) -> Column:
    weight_array = F.from_json(F.lit(json.dumps(list(weights))), "array<double>")
    weight_sum = F.reduce(
        features, F.lit(0.0), lambda acc, feature: acc + weight_array[feature]
    )
    return 1 / (1 + F.exp(-weight_sum / F.sqrt(F.size(features))))
