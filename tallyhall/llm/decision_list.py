"""Decision lists learned by sequential covering, based on Cohen, "Fast Effective Rule Induction" (1995).

Each rule is a conjunction of threshold conditions. It is grown on two thirds of the rows not covered by earlier
rules, pruned on the other third, and accepted only if its true positives significantly outnumber its false positives.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]

_CONFIDENCE_Z = 1.28


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a mapping of arrays or a Spark struct column."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions with its training counts of true (``right``) and false (``wrong``) positives."""

    conditions: tuple[Condition, ...]
    right: int
    wrong: int

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule], features: Column) -> Column:
    """Build a ``CASE`` expression over a feature struct that returns the first matching rule's text, or null."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(
            _evaluate_conditions(rule.conditions, features), str(rule)
        )
    return case_expr


def learn_rules(
    features: Features, labels: np.ndarray, max_conditions: int = 4
) -> list[Rule]:
    """Learn ordered rules that predict the positive ``labels``; empty if no rule separates the classes."""
    rules = []
    remaining_indices = np.arange(len(labels))
    while labels[remaining_indices].any():
        # Stratified split: taking every third row in label order gives both sets the same positive rate.
        sorted_indices = remaining_indices[
            np.argsort(~labels[remaining_indices], kind="stable")
        ]
        prune_indices = sorted_indices[2::3]
        grow_indices = np.setdiff1d(sorted_indices, prune_indices)
        unpruned_conditions = _grow_rule(
            _filter_rows(features, grow_indices), labels[grow_indices], max_conditions
        )
        if not unpruned_conditions:
            break
        conditions = _prune_rule(
            unpruned_conditions,
            _filter_rows(features, prune_indices),
            labels[prune_indices],
        )
        covered = _evaluate_conditions(
            conditions, _filter_rows(features, remaining_indices)
        )
        true_positives = int(labels[remaining_indices][covered].sum())
        false_positives = int(covered.sum()) - true_positives
        if true_positives - false_positives <= _CONFIDENCE_Z * math.sqrt(
            true_positives + false_positives
        ):
            break
        rules.append(Rule(conditions, true_positives, false_positives))
        remaining_indices = remaining_indices[~covered]
    return rules


def _evaluate_conditions(conditions: Sequence[Condition], features):
    return reduce(and_, (condition.holds(features) for condition in conditions))


def _filter_rows(features: Features, selection: np.ndarray) -> Features:
    return {name: values[selection] for name, values in features.items()}


def _grow_rule(
    features: Features, labels: np.ndarray, max_conditions: int
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition, up to ``max_conditions``, until only positive rows are covered."""
    conditions = ()
    while len(conditions) < max_conditions and not labels.all():
        splits = [
            split
            for name in features
            for split in _find_best_splits(name, features[name], labels)
        ]
        gain, _, best_condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions += (best_condition,)
        covered = best_condition.holds(features)
        features, labels = _filter_rows(features, covered), labels[covered]
    return conditions


def _find_best_splits(feature_name: str, values: np.ndarray, labels: np.ndarray):
    """Yield the best (FOIL gain, margin, condition) per direction. Thresholds are midpoints of adjacent values."""
    order = np.argsort(values)
    values = values[order]
    cumulative_positives = np.cumsum(labels[order])
    split_indices = np.flatnonzero(values[1:] > values[:-1])
    if not len(split_indices):
        return
    total_positives = cumulative_positives[-1]
    log_prior = math.log(labels.mean())
    counts_below = (cumulative_positives[split_indices], split_indices + 1)
    for above, (true_positives, num_covered) in (
        (True, (total_positives - counts_below[0], len(values) - counts_below[1])),
        (False, counts_below),
    ):
        gains = true_positives * (
            np.log(np.maximum(true_positives, 1) / num_covered) - log_prior
        )
        low, high = values[split_indices[gains.argmax()] :][:2].tolist()
        margin = (high - low) / (abs(high) + abs(low))
        yield round(float(gains.max()), 9), margin, Condition(
            feature_name, above, (low + high) / 2
        )


def _prune_rule(
    conditions: tuple[Condition, ...], features: Features, labels: np.ndarray
):
    """Return the shortest prefix of the rule with the best Laplace-smoothed precision on held-out rows."""

    def smoothed_precision(prefix_length: int) -> float:
        covered_labels = labels[
            _evaluate_conditions(conditions[:prefix_length], features)
        ]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return conditions[: max(range(1, len(conditions) + 1), key=smoothed_precision)]
