"""Test URL rules and features against plain Python, and the model on held-out URLs (all synthetic)."""

import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, raise_error

from cadre.errors import NoInputError
from cadre.llm import queries
from cadre.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from cadre.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlModel,
    fit_url_model,
    classify_urls,
    extract_url_features,
)
from tests.llm.support import sort_rows
from tests.support import make_df, values

CONFLICTING_COLUMNS = (
    "host path query fold rule verdict page domain entropy log_odds blocked".split()
)
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://NET/",
    "http://a.net",
    "http://a.net?x=/",
    "http://internet/",
    "http://a.net:80/",
    "HTTP://WWW.Example.NET/en/1?a=1&b=2&&#c&d",
    "http://example.net/EN/",
    "http://myexample.net/en/",
    "http://example.net/en",
    "http://ÉİΣ.org/fr/é🙂🙂\n.html",
    "x?u=ftp://example.com/de/http://b.org/fr/",
    "http://example.com#/de/",
    "http://a.org/" + "fr/.7" * 40_000,
]


def make_pages_df(spark, urls):
    df = make_df(spark, urls, "page_id bigint, url string")
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("other")))


def reference_rule_match(url):
    _, _, rest = (url or "").partition("://")
    host, slash, path = re.split("[?#]", rest)[0].partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (rule.name, rule.verdict)
        for rule in queries.URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def assert_verdicts_match_rules(classified_df, urls):
    rows = classified_df.collect()
    actual = [(*row[:4], row.verdict if row.rule else None) for row in rows]
    assert sort_rows(actual) == sort_rows(
        (page_id, *reference_rule_match(url)) for page_id, url in urls
    )
    for row in rows:
        assert row.rule or row.verdict == (BLOCK if row.block_chance > 0.5 else ALLOW)


def generate_labelled_urls(seed, size):
    """Yield (url, verdict) pairs using three block conditions, two of them feature interactions."""
    rng = random.Random(seed)
    words = "news wiki home garden recipe travel science music".split()
    for _ in range(size):
        is_hex_host = rng.random() < 0.15
        suffix = rng.choice("com org edu biz top".split())
        host = (
            f"{rng.getrandbits(80):020x}"
            if is_hex_host
            else "".join(rng.sample(words, 3))
        )
        depth, num_params = rng.randrange(1, 7), rng.randrange(5)
        query = "&".join(f"{word[0]}=x" for word in words[:num_params])
        should_block = (
            is_hex_host
            or (suffix == "top" and depth > 2)
            or (num_params > 2 and depth < 3)
        )
        path = "/".join(rng.choices(words, k=depth))
        yield f"https://{host}.{suffix}/{path}?{query}", (
            BLOCK if should_block else ALLOW
        )


def make_labelled_df(spark, rows):
    return make_df(spark, list(rows), "url string, verdict string")


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (url, verdict)
        for url in EDGE_CASE_URLS
        for verdict in (ALLOW, BLOCK, None, "unsure")
    ]
    return fit_url_model(
        make_labelled_df(spark, [*generate_labelled_urls(1, 4_000), *edge_cases]),
        max_examples=3_000,
    )


def test_model_generalizes_to_held_out_urls(spark, model):
    holdout_df = make_labelled_df(
        spark, generate_labelled_urls(2, 2_000)
    ).withColumnRenamed("verdict", "truth")
    confusion_matrix = Counter(
        values(classify_urls(holdout_df, [], model, keep=["truth"]), "truth", "verdict")
    )
    for label, wrong_label in ((ALLOW, BLOCK), (BLOCK, ALLOW)):
        assert (
            confusion_matrix[label, label] > 20 * confusion_matrix[label, wrong_label]
        )


def test_rules_apply_to_edge_case_urls_and_duplicate_rows(spark, model):
    urls = [
        *enumerate(EDGE_CASE_URLS),
        (4, EDGE_CASE_URLS[4]),
        (None, EDGE_CASE_URLS[9]),
    ]
    assert_verdicts_match_rules(
        classify_urls(make_pages_df(spark, urls), queries.URL_RULES, model), urls
    )


def test_block_rule_takes_precedence_on_length_tie(spark, model):
    rules = [UrlRule(ALLOW, "a.org", "/"), UrlRule(BLOCK, "org", "/xy")]
    classified_df = classify_urls(
        make_pages_df(spark, [(1, "http://a.org/xyz")]), rules, model
    )
    assert values(classified_df, "rule", "verdict") == [("org/xy", BLOCK)]


def test_lexical_features_match_their_definitions(spark, model):
    for row in extract_url_features(
        make_pages_df(spark, list(enumerate(EDGE_CASE_URLS))), model
    ).collect():
        url, (host, path, *_) = row.url, reference_rule_match(row.url)
        entropy = sum(
            n / len(url) * math.log2(len(url) / n) for n in Counter(url).values()
        )
        query = url.partition("://")[2].partition("#")[0].partition("?")[2]
        assert (
            row.entropy <= 8 * entropy + 1e-9 and 8 * entropy - 1e-9 < row.entropy + 1
        )
        assert row.url_length == math.floor(8 * math.log2(len(url) + 1.5))
        assert row.digit_ratio == 64 * len(re.findall("[0-9]", url)) // max(len(url), 1)
        assert row.host_depth == len(list(filter(None, host.split("."))))
        assert row.path_depth == min(len(list(filter(None, path.split("/")))), 255)
        assert row.parameters == len(list(filter(None, query.split("&"))))


def test_suffix_statistics_have_no_target_leakage(spark):
    common_domain_rows = [(f"http://common.top/{i}", BLOCK) for i in range(200)]
    train_df = make_labelled_df(
        spark, [*common_domain_rows, *[("http://alone.edu/", BLOCK)] * 3]
    )
    features_df = extract_url_features(
        train_df, fit_url_model(train_df, BoostingConfig(trees=0))
    )
    domain_stats = {
        ("alone" in row.url, row.domain_rate, row.domain_support)
        for row in features_df.collect()
    }
    assert domain_stats == {(True, 32, 0), (False, 63, 7)}


def test_empty_training_set_allows_all_and_empty_input_returns_no_rows(spark):
    empty_model = fit_url_model(make_labelled_df(spark, []))
    assert values(
        classify_urls(make_pages_df(spark, [(1, "http://a.b/")]), [], empty_model),
        "verdict",
    ) == [ALLOW]
    assert (
        classify_urls(
            make_pages_df(spark, []), queries.URL_RULES, empty_model
        ).collect()
        == []
    )


def test_query_classifies_every_page_without_python_workers(
    spark, tables_root, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    pages = pq.read_table(tables_root / "sf0.01/pages.parquet").to_pydict()
    classified_df = queries.url_verdicts(spark, str(tables_root / "sf0.01"))
    assert_verdicts_match_rules(
        classified_df, list(zip(pages["page_id"], pages["url"]))
    )
    assert plans and not re.search("Python|Arrow|Pandas|RDD", "".join(plans))


def test_saved_model_round_trips_and_survives_failed_overwrite(spark, folder):
    with pytest.raises(NoInputError):
        UrlModel.load(spark, folder)
    labelled_rows = [
        *((f"http://{n}.example.top/{n**5}?a=1", BLOCK) for n in range(40)),
        *((f"http://example.org/news/{'x' * n}", ALLOW) for n in range(40)),
    ]
    model = fit_url_model(
        make_df(spark, labelled_rows, "url string, verdict string"),
        BoostingConfig(trees=2),
    )
    model.save(folder)
    failing_df = model.suffixes.withColumn(
        "kind", raise_error(lit("stopped")).cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        UrlModel(failing_df, BoostedTrees(0.0)).save(folder)

    loaded_model = UrlModel.load(spark, folder)
    pages_df = make_pages_df(spark, list(enumerate(EDGE_CASE_URLS)))
    assert loaded_model.trees == model.trees and loaded_model.trees.trees
    before, after = (
        classify_urls(pages_df, [], m).collect() for m in (model, loaded_model)
    )
    assert sort_rows(before) == sort_rows(after)


def brute_force_tree_predictions(rows, depth):
    """Fit a tree to (features, gradient, hessian) rows and return leaf values keyed by features."""

    def leaf_weight(node_rows):
        return -sum(row[1] for row in node_rows) / (
            sum(row[2] for row in node_rows) + 1
        )

    def gain(node_rows):
        return -leaf_weight(node_rows) * sum(row[1] for row in node_rows) / 2

    candidate_splits = [
        [
            [row for row in rows if (row[0][feature] <= threshold) == is_left]
            for is_left in (True, False)
        ]
        for feature in range(3)
        for threshold in range(8)
    ]
    best_split = max(candidate_splits, key=lambda split: sum(map(gain, split)))
    if not depth or sum(map(gain, best_split)) - gain(rows) <= 0.5:
        return {row[0]: 0.6 * leaf_weight(rows) for row in rows}
    return {
        k: v
        for child in best_split
        for k, v in brute_force_tree_predictions(child, depth - 1).items()
    }


def test_fitted_trees_match_exhaustive_split_search(spark):
    rng = random.Random(5)
    points = [tuple(rng.randrange(8) for _ in range(3)) for _ in range(600)]
    labels = [(a > 4) != (b > 2) or rng.random() < c / 20 for a, b, c in points]
    log_odds = dict.fromkeys(
        points, math.log((sum(labels) + 1) / (labels.count(False) + 1))
    )
    for _ in range(3):
        probabilities = [1 / (1 + math.exp(-log_odds[point])) for point in points]
        rows = [
            (x, p - y, p * (1 - p)) for x, p, y in zip(points, probabilities, labels)
        ]
        for point, value in brute_force_tree_predictions(rows, depth=2).items():
            log_odds[point] += value

    rows = [(*point, label) for point, label in zip(points, labels)]
    train_df = make_df(
        spark, [*rows, (*points[0], None)], "a int, b int, c int, y boolean"
    )
    fitted = fit_trees(
        train_df.repartition(5), ["a", "b", "c"], "y", BoostingConfig(trees=3, depth=2)
    )

    actual = {
        row[:3]: row[3]
        for row in train_df.select("a", "b", "c", fitted.log_odds()).collect()
    }
    assert actual == pytest.approx(log_odds, abs=1e-4)
