"""URL filtering with allow/block rules and a classifier trained on the URLs those rules label.

Two character n-gram language models are trained, one on allowed URLs and one on blocked URLs. Both
are variable-order Markov models with Witten-Bell smoothing, which interpolates each context with
shorter ones according to how well it has been observed. A URL's score is its log-likelihood ratio
per character, calibrated on held-out labelled URLs.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    ascii_lower,
    coalesce_empty,
    unwrap_columns,
    wrap_columns,
)
from tillhouse.operators.lookup import lookup_join, broadcast_if_small
from tillhouse.storage.scratch import checkpoint

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
# Uniform base probability of a character, before any n-gram counts are applied.
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_MIN_VARIANCE = 1e-4
_MIN_HELD_OUT = 3


class UrlRule(NamedTuple):
    """An allow or block rule for paths starting with ``path`` on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(coalesce_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, up to the next ``?`` or ``#``. Host and path are empty without ``://``."""
    return F.regexp_extract(coalesce_empty(url), _HOST_AND_PATH_PATTERN, 2)


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``, or null. Block wins ties."""
    cases = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    ):
        if rule.verdict not in VERDICTS:
            raise ValueError(f"a verdict is one of {VERDICTS}, not {rule.verdict!r}")
        matches = F.concat(F.lit("."), host).endswith(
            f".{rule.host}"
        ) & path.startswith(rule.path)
        name = F.lit(rule.host + rule.path).alias("name")
        cases = cases.when(
            matches, F.struct(name, F.lit(rule.verdict).alias("verdict"))
        )
    return cases


def _char_ngrams(url: Column | str, order: int) -> Column:
    """Return the URL's character n-grams of length ``order``, padded with start and end markers."""
    padded = F.concat(F.lit(_START * (order - 1)), url, F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order}}}))."), 1)


def _explode_ngram_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each ``gram`` into one row per suffix (``ending``).

    The ``context`` column holds the suffix without its last character.
    """
    suffixes = F.array(
        *(F.right("gram", F.lit(length)) for length in range(1, order + 1))
    )
    exploded = ngrams.select("*", F.posexplode(suffixes).alias("depth", "ending"))
    return exploded.withColumn("context", F.left("ending", "depth"))


class UrlModels:
    """The allow and block language models, trained on distinct ``url`` and ``verdict`` rows."""

    def __init__(self, labelled: DataFrame, order: int):
        self._order = order
        ngrams = (
            labelled.select(
                "verdict", F.explode(_char_ngrams("url", order)).alias("gram")
            )
            .groupBy("gram")
            .agg(
                *(F.count_if(F.col("verdict") == name).alias(name) for name in VERDICTS)
            )
        )
        counts = _explode_ngram_suffixes(ngrams, order).groupBy("context", "ending")
        self._counts = broadcast_if_small(
            counts.agg(*(F.sum(name).alias(name) for name in VERDICTS))
        )
        self._contexts = broadcast_if_small(
            self._counts.groupBy("context").agg(
                *(F.sum(name).alias(f"{name}_total") for name in VERDICTS),
                *(
                    F.count_if(F.col(name) > 0).alias(f"{name}_kinds")
                    for name in VERDICTS
                ),
            )
        )

    def _log_ratios(self, ngrams: DataFrame) -> DataFrame:
        def log_probability(name: str) -> Column:
            def interpolate(lower_order: Column, level: Column) -> Column:
                total = level[f"{name}_total"]
                n_types = level[f"{name}_kinds"]
                smoothed = (
                    F.coalesce(level[name], F.lit(0)) + n_types * lower_order
                ) / (total + n_types)
                return F.when(total > 0, smoothed).otherwise(lower_order)

            return F.log(
                F.aggregate("levels", F.lit(_UNSEEN_CHAR_PROBABILITY), interpolate)
            )

        joined = lookup_join(
            _explode_ngram_suffixes(ngrams, self._order), self._contexts, ["context"]
        )
        joined = lookup_join(joined, self._counts, ["context", "ending"]).drop(
            "context", "ending"
        )
        levels = F.sort_array(F.collect_list(F.struct(*joined.drop("gram").columns)))
        by_ngram = joined.groupBy("gram").agg(levels.alias("levels"))
        ratio = log_probability(BLOCK) - log_probability(ALLOW)
        return by_ngram.select("gram", ratio.alias("ratio"))

    def scores(self, urls: DataFrame) -> DataFrame:
        """Score each distinct ``url``. A positive ``score`` favours the block model."""
        ngrams = urls.select(
            "url", F.explode(_char_ngrams("url", self._order)).alias("gram")
        )
        ratios = broadcast_if_small(self._log_ratios(ngrams.select("gram").distinct()))
        # Decimal sums are exact, so the score does not depend on aggregation order.
        mean = F.avg(F.col("ratio").cast("decimal(18, 12)")).cast("double")
        return (
            lookup_join(ngrams, ratios, ["gram"], "inner")
            .groupBy("url")
            .agg(mean.alias("score"))
        )


def _calibrate_score(held_out: DataFrame, score: Column) -> Column:
    """Convert a score to a block probability, assuming equal class priors.

    The held-out scores of the two classes are modelled as Gaussians with a shared variance.
    Returns 0.5 if there are too few scores or they do not separate the classes.
    """
    by_verdict = held_out.groupBy("verdict")
    moments = by_verdict.agg(F.count("*"), F.avg("score"), F.var_pop("score")).collect()
    means = {
        verdict: mean for verdict, count, mean, _ in moments if count >= _MIN_HELD_OUT
    }
    if len(means) < len(VERDICTS) or means[BLOCK] <= means[ALLOW]:
        return F.lit(0.5)
    variance = max(
        sum(class_variance for *_, class_variance in moments) / 2, _MIN_VARIANCE
    )
    slope = (means[BLOCK] - means[ALLOW]) / variance
    midpoint = (means[BLOCK] + means[ALLOW]) / 2
    return 1 / (1 + F.exp(slope * (midpoint - score)))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    examples: DataFrame | None = None,
    *,
    order: int = 5,
    block_above: float = 0.5,
    held_out_one_in: int = 5,
    url_column: str = "url",
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict``.

    The longest matching rule sets the verdict and is recorded in ``rule``. An unmatched URL is
    blocked if its probability exceeds ``block_above``. The models are trained on all distinct URLs
    that match a rule and on any ``examples`` (``url`` and ``verdict``), except those held out for
    calibration.

    A null URL is treated as an empty string. Duplicate rows are all returned but are deduplicated
    for training, with conflicting labels resolved to block. If too few URLs are labelled to
    calibrate, the models block nothing. Other columns are preserved, and empty input gives empty
    output.
    """
    rule = longest_matching_rule(F.col("host"), F.col("path"), rules)
    parsed = wrap_columns(
        pages,
        url=coalesce_empty(url_column),
        host=url_host(url_column),
        path=url_path(url_column),
    ).withColumn("rule", rule)
    urls = parsed.select("url", "rule.verdict")
    if examples is not None:
        urls = urls.union(examples.select(coalesce_empty("url"), "verdict"))
    urls = checkpoint(urls.groupBy("url").agg(F.max("verdict").alias("verdict")))
    labelled = urls.filter(F.col("verdict").isin(*VERDICTS))
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(held_out_one_in)) == 0

    scores = checkpoint(UrlModels(labelled.filter(~is_held_out), order).scores(urls))
    probability = _calibrate_score(
        labelled.filter(is_held_out).join(scores, "url"), F.col("score")
    )
    predicted_verdict = F.when(probability > block_above, BLOCK).otherwise(ALLOW)
    output_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("rule.name"),
        "block_probability": probability,
        "verdict": F.coalesce("rule.verdict", predicted_verdict),
    }
    return unwrap_columns(lookup_join(parsed, scores, ["url"]), output_columns)
