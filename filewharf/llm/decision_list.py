"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

See Fürnkranz and Widmer, "Incremental Reduced Error Pruning" (1994), and Cohen, "Fast Effective
Rule Induction" (1995).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on ``features``, which may be NumPy arrays or Spark columns."""
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features):
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. A row is rejected by the first matching rule, and kept if none match."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null."""
        empty_case = F.when(F.lit(False), F.lit(None).cast("string"))
        return reduce(
            lambda acc, rule: acc.when(rule.holds(features), str(rule)),
            self.rules,
            empty_case,
        )


def learn_decision_list(
    features: Features, is_bad: np.ndarray, min_precision: float = 0.8, seed: int = 0
) -> DecisionList:
    """Learn rules that cover the bad rows, fitting each rule on the rows not yet covered.

    Each rule is grown on two thirds of those rows and pruned on the remaining holdout set. Learning stops
    when a rule's holdout precision falls below ``min_precision``. Single-class input produces no rules.
    """
    rng, rules = np.random.default_rng(seed), []
    while is_bad.any():
        holdout = np.zeros(len(is_bad), bool)
        for class_mask in (is_bad, ~is_bad):
            holdout[rng.permutation(np.flatnonzero(class_mask))[1::3]] = True
        conditions = _grow_rule(_select_rows(features, ~holdout), is_bad[~holdout])
        if not conditions:
            break
        rule = _prune_rule(conditions, _select_rows(features, holdout), is_bad[holdout])
        covered = rule.holds(features)
        holdout_labels = is_bad[covered & holdout]
        if not len(holdout_labels) or holdout_labels.mean() < min_precision:
            break
        rules.append(rule)
        features = _select_rows(features, ~covered)
        is_bad = is_bad[~covered]
    return DecisionList(tuple(rules))


def _select_rows(features: Features, mask: np.ndarray) -> Features:
    return {name: values[mask] for name, values in features.items()}


def _grow_rule(features: Features, is_bad: np.ndarray) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until only bad rows are covered or no condition has positive gain."""
    conditions = []
    while not is_bad.all() and (condition := _find_best_condition(features, is_bad)):
        conditions.append(condition)
        covered = condition.holds(features)
        features = _select_rows(features, covered)
        is_bad = is_bad[covered]
    return tuple(conditions)


def _find_best_condition(features: Features, is_bad: np.ndarray) -> Condition | None:
    """Return the condition with the highest FOIL gain, breaking ties by the widest gap between adjacent values."""
    best_condition, best_score = None, (0.0, np.inf)
    for name, values in features.items():
        unique_values, ranks = np.unique(values, return_inverse=True)
        if len(unique_values) < 2:
            continue
        n_below = np.bincount(ranks).cumsum()[:-1]
        n_bad_below = np.bincount(ranks, is_bad).cumsum()[:-1]
        gaps = np.diff(unique_values) / values.std()
        split_counts = {
            False: (n_below, n_bad_below),
            True: (len(values) - n_below, is_bad.sum() - n_bad_below),
        }
        for above, (n_covered, n_bad) in split_counts.items():
            gains = np.round(
                n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean()), 9
            )
            idx = np.lexsort((gaps, gains))[-1]
            if (gains[idx], gaps[idx]) > best_score:
                best_condition = Condition(
                    name, above, float(unique_values[idx : idx + 2].mean())
                )
                best_score = (gains[idx], gaps[idx])
    return best_condition


def _prune_rule(
    conditions: tuple[Condition, ...], features: Features, is_bad: np.ndarray
) -> Rule:
    """Return the shortest prefix of ``conditions`` that minimizes errors on the given rows."""
    candidates = (Rule(conditions[:length]) for length in range(1, len(conditions) + 1))
    return min(
        candidates, key=lambda rule: np.count_nonzero(rule.holds(features) != is_bad)
    )
