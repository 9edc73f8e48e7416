import random
import re

import pytest

from coursepulse.llm.urls import classify_urls, train_url_model
from tests.llm.corpora import get_final_plan, random_words

RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


def make_labelled_urls(spark, seed):
    # The sites are synthetic test data.
    rng, rows = random.Random(seed), []
    for i in range(300):
        site, page = random_words(rng, 2, "bdfgklmnrt")
        topic = rng.choice(["casino", "pills"] if i % 2 else ["news", "wiki", ""])
        template = rng.choice(
            ["http://{0}{1}.example/{2}", "https://{0}.example/{2}/{1}?q=1"]
        )
        rows.append((template.format(site, topic, page), i % 2 == 1))
    return spark.createDataFrame(
        [*rows, (None, True), ("x", None)], "url string, blocked boolean"
    )


@pytest.fixture(scope="module")
def weights(spark):
    return train_url_model(make_labelled_urls(spark, 1), steps=12)


def test_held_out_accuracy(spark, weights):
    classified = classify_urls(
        make_labelled_urls(spark, 2).dropna(), weights, rules={}, threshold=0.5
    )
    assert classified.where("blocked = (verdict = 'block')").count() >= 0.97 * 300


def test_classification_uses_no_python_udfs_or_shuffles(spark, sample_dir, weights):
    classified = classify_urls(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), weights, RULES
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_final_plan(classified))


def test_edge_case_urls(spark, weights):
    expected = {
        None: ("", "", None),
        "": ("", "", None),
        "example.net/en/": ("", "", None),
        "HTTP://A.Example.NET/en/1?x=/y#z": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/"),
        "http://example.net?next=/en/": ("example.net", "", None),
        "http://net/": ("net", "/", "net/"),
        "http://planet/": ("planet", "/", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "x://É.org/fr/a\nb://c#d": ("É.org", "/fr/a\nb://c", "org/fr/"),
        "://" + "a" * 200_000: ("a" * 200_000, "", None),
    }
    rows = [(url, 1, 2) for url in expected] * 2
    pages = spark.createDataFrame(rows, "url string, host int, rule int")
    classified = classify_urls(pages, weights, RULES).collect()
    assert len(classified) == 2 * len(expected)
    assert {row.url: (row.host, row.path, row.rule) for row in classified} == expected
    assert {row.verdict for row in classified} == {"allow", "block"}


def test_large_rule_set_matches_brute_force(spark, weights):
    def random_host_path(min_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(min_labels, 6))
        )
        return host, "/" + "".join(rng.choices("ab/.", k=rng.randrange(5)))

    def find_longest_match(host, path):
        matches = [
            a + b
            for a, b in rule_parts
            if f".{host}".endswith(f".{a}") and path.startswith(b)
        ]
        return min(matches, key=lambda rule: (-len(rule), rule), default=None)

    rng = random.Random(3)
    rule_parts = [random_host_path(3) for _ in range(3000)]
    rules = {host + path: rng.choice(["allow", "block"]) for host, path in rule_parts}
    pages = spark.createDataFrame(
        [("x://" + "".join(random_host_path(1)),) for _ in range(500)], "url string"
    )
    classified = classify_urls(pages, weights, rules).collect()
    assert [row.rule for row in classified] == [
        find_longest_match(row.host, row.path) for row in classified
    ]
    assert all(row.verdict == rules[row.rule] for row in classified if row.rule)
    assert 100 < sum(row.rule is None for row in classified) < 400


def test_empty_tables(spark, weights):
    empty_df = make_labelled_urls(spark, 1).limit(0)
    assert classify_urls(empty_df, weights, RULES).isEmpty()
    classified = classify_urls(
        make_labelled_urls(spark, 1), train_url_model(empty_df, steps=1), RULES
    )
    assert classified.where("verdict != 'allow'").isEmpty()
