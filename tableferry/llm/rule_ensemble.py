"""A text quality classifier built from a small, interpretable set of weighted rules over text statistics.

Based on RuleFit (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008): every path in a
set of boosted trees is a candidate rule, and lasso regularization selects a sparse subset. The fitted
model is evaluated as a single Spark expression.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import unique_column_name
from tableferry.llm.labelled import MAX_TRAINING_ROWS, sample_training_data
from tableferry.llm.logistic import fit_logistic, sigmoid
from tableferry.llm.text_statistics import STATISTICS, text_statistics

Sample = dict[str, np.ndarray]

_LEARNING_RATE = 0.3
_ROW_SUBSAMPLE_RATE = 0.7
_MIN_LEAF_ROWS = 2
_MIN_GAIN = 2.0


@dataclass(frozen=True, order=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...] = ()

    def narrowed(self, condition: Condition) -> Rule:
        """Return a copy with ``condition`` added, replacing any bound with the same statistic and direction."""
        retained = [
            c
            for c in self.conditions
            if (c.statistic, c.above) != (condition.statistic, condition.above)
        ]
        return Rule(tuple(sorted([*retained, condition])))

    def holds(self, statistics: Column | Sample) -> Column | np.ndarray:
        """Evaluate the rule, returning an expression for a struct column or a boolean mask for arrays."""
        predicates = [
            (operator.gt if condition.above else operator.le)(
                statistics[condition.statistic], condition.threshold
            )
            for condition in self.conditions
        ]
        return reduce(operator.and_, predicates)

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds of good quality are the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the predicted probability as an expression over a struct of statistics."""
        terms = [F.lit(self.intercept)]
        terms += [
            F.when(rule.holds(statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-reduce(operator.add, terms)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, including duplicates, without a shuffle.

        Null and empty texts are scored normally, with all statistics set to 0. Each text is processed in
        full by a single task, regardless of length. Empty input returns no rows.
        """
        stats_df = docs.select("doc_id", text_statistics().alias("statistics"))
        return stats_df.select(
            "doc_id", self.probability(F.col("statistics")).alias("score")
        )

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Return the rows of ``docs`` that score at least ``min_score``, unchanged."""
        stats_col = unique_column_name(docs, "statistics")
        return (
            docs.withColumn(stats_col, text_statistics())
            .filter(self.probability(F.col(stats_col)) >= min_score)
            .drop(stats_col)
        )

    def __str__(self) -> str:
        lines = [f"{weight:+.2f} if {rule}" for rule, weight in self.weights.items()]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    trees: int = 40,
    depth: int = 4,
    l1: float = 0.5,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a model on at most ``max_rows`` documents. ``labels`` has ``doc_id`` and ``label`` (1 for good quality).

    Only the statistics of the sampled rows are collected to the driver. A higher ``l1`` selects fewer
    rules, and rules with more conditions are penalized more heavily. If all labels belong to one class,
    the model has no rules and always predicts that class. With no labels, every text scores 0.5.
    """
    stats_df = sample_training_data(docs, labels, max_rows, seed).withColumn(
        "statistics", text_statistics()
    )
    table = (
        stats_df.select("doc_id", "label", "statistics.*").toArrow().sort_by("doc_id")
    )
    features = {name: table[name].to_numpy() for name in STATISTICS}
    targets = table["label"].to_numpy()

    # Deduplicate rules that match the same rows, keeping the shortest.
    rules_by_coverage: dict[bytes, Rule] = {}
    for rule in sorted(
        _generate_boosted_rules(features, targets, trees, depth, seed),
        key=lambda rule: len(rule.conditions),
    ):
        rules_by_coverage.setdefault(np.packbits(rule.holds(features)).tobytes(), rule)
    rules = list(rules_by_coverage.values())

    rule_matrix = np.array(
        [rule.holds(features) for rule in rules], np.float64
    ).reshape(len(rules), len(targets))
    penalties = l1 * np.sqrt([len(rule.conditions) for rule in rules])
    intercept, weights = fit_logistic(
        rule_matrix.T.dot, rule_matrix.dot, targets, l1=penalties
    )
    ranked_indices = np.argsort(-np.abs(weights), kind="stable")[
        : np.count_nonzero(weights)
    ]
    return RuleEnsemble(
        intercept, {rules[index]: float(weights[index]) for index in ranked_indices}
    )


def _generate_boosted_rules(
    features: Sample, targets: np.ndarray, trees: int, depth: int, seed: int
) -> Iterator[Rule]:
    """Fit gradient-boosted trees with row and feature subsampling, yielding the path to each node as a rule."""
    rng = np.random.default_rng(seed)
    margins = np.full(
        len(targets),
        math.log((targets.sum() + 0.5) / (len(targets) - targets.sum() + 0.5)),
    )
    for _ in range(trees):
        probabilities = sigmoid(margins)
        residuals = targets - probabilities
        hessians = probabilities * (1 - probabilities)
        feature_subset = rng.choice(
            list(features), math.ceil(len(features) / 2), replace=False
        ).tolist()
        nodes = [
            (
                Rule(),
                np.flatnonzero(rng.random(len(targets)) < _ROW_SUBSAMPLE_RATE),
                depth,
            )
        ]
        while nodes:
            path, rows, remaining_depth = nodes.pop()
            node_features = {name: features[name][rows] for name in feature_subset}
            if remaining_depth and (
                split := _find_best_split(
                    node_features, residuals[rows], hessians[rows]
                )
            ):
                statistic, threshold = split
                for above in (False, True):
                    child = path.narrowed(Condition(statistic, above, threshold))
                    nodes.append(
                        (
                            child,
                            rows[(node_features[statistic] > threshold) == above],
                            remaining_depth - 1,
                        )
                    )
                    yield child
            elif path.conditions:
                margins[path.holds(features)] += (
                    _LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )


def _find_best_split(
    features: Sample, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[str, float] | None:
    """Return the statistic and threshold with the highest second-order gain, or None if no split qualifies."""
    if len(residuals) < 2 * _MIN_LEAF_ROWS:
        return None
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_split = None
    best_gain = _MIN_GAIN + residual_sum**2 / (hessian_sum + 1)
    split_indices = np.arange(_MIN_LEAF_ROWS - 1, len(residuals) - _MIN_LEAF_ROWS)
    for statistic, column in features.items():
        order = np.argsort(column, kind="stable")
        lower = column[order[split_indices]]
        upper = column[order[split_indices + 1]]
        left_residual = np.cumsum(residuals[order])[split_indices]
        left_hessian = np.cumsum(hessians[order])[split_indices]
        gains = left_residual**2 / (left_hessian + 1) + (
            residual_sum - left_residual
        ) ** 2 / (hessian_sum - left_hessian + 1)
        gains[lower == upper] = 0
        if gains[index := gains.argmax()] > best_gain:
            best_split = (statistic, float(lower[index] + upper[index]) / 2)
            best_gain = gains[index]
    return best_split
