"""Allow or block pages based only on their URL, implemented entirely in Spark SQL.

A short list of rules takes precedence. Remaining URLs are classified by gradient-boosted trees,
using lexical features and the block rates of labelled URLs with the same suffixes.

A URL's *host* runs from its first ``://`` to the next ``/``, ``?``, ``#`` or the end, with ASCII
letters lowercased. Its *path* runs from there to ``?``, ``#`` or the end. Both are empty if the URL
is null or has no ``://``.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    expr,
    get,
    length,
    lit,
    log2,
    map_from_arrays,
    pmod,
    regexp_count,
    regexp_extract,
    struct,
    translate,
    try_divide,
    when,
    xxhash64,
)

from cadre.llm.boosting import BoostedTrees, BoostingConfig, as_bin, fit_trees
from cadre.llm.execution import broadcast_if_small, stage
from cadre.sources.editions import get_current_edition_path, new_edition
from cadre.sources.scratch import work_folder
from cadre.sources.tables import table_path, write_table

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 1_000_000

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_NUM_FOLDS = 5
# Feature binning: the number of bins for ratios and rates, and bins per doubling for lengths.
_RATIO_STEPS, _SIZE_STEPS = 64, 8

# URL components used for target encoding: the top-level domain, the last two host labels, the file
# extension, and the first directory in the path.
_SUFFIX_EXPRESSIONS = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": r"regexp_extract(path, r'\.([^./]*+)\z', 1)",
    "section": "regexp_extract(path, '^/([^/]*+)/', 1)",
}


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` for URLs on a lowercase ``host`` or its subdomains with a ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(f"Not a usable rule: {self}")

    @property
    def name(self) -> str:
        """The concatenated host and path, such as ``example.org/docs/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Fitted ``trees`` and the ``suffixes`` statistics table used to compute their features."""

    suffixes: DataFrame
    trees: BoostedTrees

    def save(self, folder: str) -> None:
        """Save the model for later crawls, replacing any existing model in ``folder``.

        Readers switch to the new trees and statistics atomically, once both are fully written.
        """
        spark = self.suffixes.sparkSession
        trees_df = spark.range(1, numPartitions=1).select(
            lit(self.trees.to_json()).alias("trees")
        )
        with new_edition(spark, folder) as edition_path:
            write_table(self.suffixes, edition_path, "suffixes")
            write_table(trees_df, edition_path, "trees")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "UrlModel":
        """Load the latest model from ``folder``. Raises ``NoInputError`` if there is none."""
        edition_path = get_current_edition_path(spark, folder)
        (trees_json,) = spark.read.parquet(f"{edition_path}/trees").first()
        return cls(
            spark.read.parquet(f"{edition_path}/suffixes"),
            BoostedTrees.from_json(trees_json),
        )


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table from ``data_dir``."""
    schema = "page_id bigint, url string, html string"
    return spark.read.schema(schema).parquet(table_path(data_dir, "pages"))


def label_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return the ``url`` and ``verdict`` of pages that match a rule, for use as training data."""
    urls = _parse_urls(pages).withColumn("rule", _longest_matching_rule(rules))
    return urls.select("url", "rule.verdict").dropna()


def fit_url_model(
    labelled: DataFrame,
    boosting: BoostingConfig = BoostingConfig(),
    max_examples: int = MAX_EXAMPLES,
    folder: str | None = None,
) -> UrlModel:
    """Train a URL classifier on rows of ``url`` and ``verdict``.

    Suffix statistics use all labelled URLs and are staged in ``folder``, or in the shared folder by
    default. The trees are fitted on a hash-based sample of up to roughly ``max_examples`` rows.

    Rows are deduplicated, a URL with both verdicts counts towards both classes, and rows with any
    other verdict are dropped. A model trained on no examples allows every URL.
    """
    valid_labels = (
        labelled.filter(col("verdict").isin(ALLOW, BLOCK))
        .select("url", "verdict")
        .distinct()
    )
    with work_folder(labelled.sparkSession) as work:
        valid_labels = stage(valid_labels, work)
        urls = _parse_urls(valid_labels, (col("verdict") == BLOCK).alias("blocked"))
        suffix_stats = stage(_compute_suffix_statistics(urls), folder)
        is_sampled = (
            pmod(xxhash64("url", "blocked"), lit(valid_labels.count() or 1))
            < max_examples
        )
        examples, feature_names = _with_features(urls.filter(is_sampled), suffix_stats)
        return UrlModel(
            suffix_stats, fit_trees(examples, feature_names, "blocked", boosting)
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Classify each page's URL using the rules, falling back to the model.

    Returns the ``keep`` columns plus ``host``, ``path``, ``rule``, ``verdict`` and ``block_chance``.
    ``rule`` is the longest matching rule and determines the verdict; block rules win ties. If no
    rule matches, ``rule`` is null and the URL is blocked when ``block_chance`` exceeds 0.5.

    Null URLs are treated as empty, and long URLs are not truncated. Duplicate rows are preserved,
    other columns are ignored, and empty input returns an empty result.
    """
    urls, _ = _with_features(
        _parse_urls(pages, struct(*keep).alias("page")), model.suffixes
    )
    scored = urls.withColumns(
        {"rule": _longest_matching_rule(rules), "log_odds": model.trees.log_odds()}
    )
    log_odds = col("log_odds")
    return scored.select(
        "page.*",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", when(log_odds > 0, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        (1 / (1 + exp(-log_odds))).alias("block_chance"),
    )


def extract_url_features(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Return each row's ``url`` and model features, to help explain a verdict."""
    urls, feature_names = _with_features(_parse_urls(pages), model.suffixes)
    return urls.select("url", *feature_names)


def _parse_urls(pages: DataFrame, *extra_columns: Column) -> DataFrame:
    host, path, query = (
        regexp_extract("url", _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return pages.select(
        coalesce("url", lit("")).alias("url"), *extra_columns
    ).withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
            "query": query,
            "fold": pmod(F.hash("url"), lit(_NUM_FOLDS)),
        }
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    dotted_host = concat(lit("."), "host")
    path = col("path")
    rule_matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.name), r.verdict == ALLOW, r.name)
        )
    )
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def _compute_suffix_statistics(urls: DataFrame) -> DataFrame:
    """Compute per-fold smoothed block ``rates`` and ``supports`` by ``kind`` and ``suffix``.

    Statistics are computed out of fold to prevent target leakage: a URL's features exclude its own
    label, so the trees rely on them only to the extent that they generalize to unseen URLs.
    """
    suffixes_by_kind = map_from_arrays(
        lit(list(_SUFFIX_EXPRESSIONS)), array(*map(expr, _SUFFIX_EXPRESSIONS.values()))
    )
    rates, supports = [], []
    for fold in range(_NUM_FOLDS):
        is_out_of_fold = col("fold") != fold
        total_count = count_if(is_out_of_fold)
        blocked_count = count_if(is_out_of_fold & col("blocked"))
        rates.append(as_bin(_RATIO_STEPS * (blocked_count + 1) / (total_count + 2)))
        supports.append(as_bin(log2(total_count + 1)))
    return (
        urls.select(
            "fold", "blocked", explode(suffixes_by_kind).alias("kind", "suffix")
        )
        .groupBy("kind", "suffix")
        .agg(array(*rates).alias("rates"), array(*supports).alias("supports"))
        .withColumn("suffix", xxhash64("suffix"))
    )


def _with_features(
    urls: DataFrame, suffix_stats: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Add all feature columns to parsed URLs and return the DataFrame and the feature names."""
    features = {name: as_bin(value) for name, value in _lexical_features().items()}
    lookup = broadcast_if_small(suffix_stats)
    for kind, sql in _SUFFIX_EXPRESSIONS.items():
        kind_stats = lookup.filter(col("kind") == kind).select(
            col("suffix").alias(kind),
            struct("rates", "supports").alias(f"{kind}_figures"),
        )
        urls = urls.withColumn(kind, xxhash64(expr(sql))).join(kind_stats, kind, "left")
        rate, support = (
            get(f"{kind}_figures.{name}", "fold") for name in ("rates", "supports")
        )
        features[f"{kind}_rate"] = coalesce(rate, lit(_RATIO_STEPS // 2))
        features[f"{kind}_support"] = coalesce(support, lit(0))
    return urls.withColumns(features), list(features)


def _lexical_features() -> dict[str, Column]:
    def log_length(column: str) -> Column:
        return _SIZE_STEPS * log2(length(column) + 1.5)

    def match_ratio(pattern: str) -> Column:
        return try_divide(
            count_matches("url", pattern) * float(_RATIO_STEPS), length("url")
        )

    def count_matches(column: str, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    return {
        "url_length": log_length("url"),
        "host_length": log_length("host"),
        "path_length": log_length("path"),
        "host_depth": count_matches("host", r"[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "parameters": count_matches("query", "[^&]+"),
        "digit_ratio": match_ratio("[0-9]"),
        "symbol_ratio": match_ratio("[^0-9A-Za-z]"),
        "entropy": _SIZE_STEPS * _entropy("url"),
    }


def _entropy(column: str) -> Column:
    """Compute Shannon entropy in bits per character from run lengths of the sorted characters."""
    sorted_chars = (
        f"array_append(sort_array(regexp_extract_all({column}, '(?s).', 0)), '')"
    )
    initial_state = "named_struct('last', '', 'run', 1, 'total', 0D)"
    extend_run = "named_struct('last', c, 'run', s.run + 1, 'total', s.total)"
    start_run = (
        "named_struct('last', c, 'run', 1, 'total', s.total + s.run * log2(s.run))"
    )
    run_stats = expr(
        f"aggregate({sorted_chars}, {initial_state}, (s, c) -> if(c = s.last, {extend_run}, {start_run}))"
    )
    return log2(length(column)) - try_divide(run_stats["total"], length(column))
