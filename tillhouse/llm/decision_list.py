"""Learn a short, interpretable decision list of threshold rules from labelled numeric features.

Sequential covering learns one rule at a time and removes the rows it covers. Each rule is grown on
two thirds of the remaining rows and pruned on the other third (Fuernkranz and Widmer, "Incremental
reduced error pruning"). One candidate is grown per feature and the most precise is selected,
because a single greedy search favours one broad, impure split over two precise ones. Learning stops
when no candidate generalises to the holdout rows.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Statistics = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """The predicate ``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds[Values: (Column, np.ndarray)](
        self, features: Mapping[str, Values]
    ) -> Values:
        """Evaluate the condition on Spark columns or numpy arrays."""
        values = features[self.statistic]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covers[Values: (Column, np.ndarray)](
    rule: Rule, features: Mapping[str, Values]
) -> Values:
    return reduce(and_, (condition.holds(features) for condition in rule))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null."""
    cases = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        cases = cases.when(_covers(rule, features), " and ".join(map(str, rule)))
    return cases


def _best_condition(
    features: Statistics, labels: np.ndarray, mask: np.ndarray
) -> Condition | None:
    """Find the split between adjacent values with the highest information gain on positive rows."""
    best, best_gain = None, 1e-9
    for name, column in features.items():
        values, bins = np.unique(column[mask], return_inverse=True)
        num_below, pos_below = (
            np.cumsum(np.bincount(bins, w))[:-1] for w in (None, labels[mask])
        )
        for above in (True, False) if len(values) > 1 else ():
            covered = mask.sum() - num_below if above else num_below
            true_pos = labels[mask].sum() - pos_below if above else pos_below
            gains = true_pos * np.log(
                np.maximum(true_pos, 1) / covered / labels[mask].mean()
            )
            if gains[split := gains.argmax()] > best_gain:
                best = Condition(name, above, float(values[split : split + 2].mean()))
                best_gain = gains[split]
    return best


def _grow_rule(
    seed_feature: str,
    features: Statistics,
    labels: np.ndarray,
    mask: np.ndarray,
    max_length: int,
) -> Rule:
    rule: Rule = ()
    while len(rule) < max_length and labels[mask].any():
        candidates = features if rule else {seed_feature: features[seed_feature]}
        if not (condition := _best_condition(candidates, labels, mask)):
            break
        rule = (*rule, condition)
        mask = mask & condition.holds(features)
    return rule


def _prune_rule(
    rule: Rule, features: Statistics, labels: np.ndarray, *masks: np.ndarray
) -> Rule:
    """Drop conditions as long as the score (true minus false positives) does not decrease.

    Candidates are scored on the first row mask, with later masks breaking ties.
    """

    def score_rule(candidate: Rule) -> list[int]:
        covered = _covers(candidate, features)
        return [
            2 * labels[mask & covered].sum() - (mask & covered).sum() for mask in masks
        ]

    pruned_rules = (
        [rule[:i] + rule[i + 1 :] for i in range(len(rule))] if len(rule) > 1 else []
    )
    best = max([*pruned_rules, rule], key=score_rule)
    return rule if best == rule else _prune_rule(best, features, labels, *masks)


def learn_rules(
    features: Statistics,
    labels: np.ndarray,
    max_conditions: int = 3,
    min_precision: float = 0.8,
    min_rows: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rules that match the positive (bad) rows marked by ``labels``.

    Input rows must be in random order. A rule is accepted if it newly covers at least ``min_rows``
    positive rows and reaches ``min_precision`` both on all newly covered rows and on their holdout
    subset.
    """
    rules: list[Rule] = []
    remaining = np.ones(len(labels), bool)
    holdout = np.arange(len(labels)) % 3 == 2
    while True:
        precision: dict[Rule, float] = {}
        for name in features:
            if grown := _grow_rule(
                name, features, labels, remaining & ~holdout, max_conditions
            ):
                rule = _prune_rule(
                    grown, features, labels, remaining & holdout, remaining
                )
                mask = remaining & _covers(rule, features)
                true_pos, subsets = labels[mask].sum(), (
                    labels[mask],
                    labels[mask & holdout],
                )
                if true_pos >= min_rows and all(
                    y.sum() >= min_precision * len(y) for y in subsets
                ):
                    precision[rule] = (true_pos + 1) / (mask.sum() + 2)
        if not precision:
            return rules
        rules.append(max(precision, key=precision.get))
        remaining &= ~_covers(rules[-1], features)
