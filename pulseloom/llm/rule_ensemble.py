"""Sparse rule ensembles (Friedman and Popescu, 2008): fitted in NumPy, applied as Spark columns.

Every path from the root in a sequence of shallow boosted trees is a candidate rule. A lasso
logistic regression then selects a sparse subset of the rules.
"""

import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, exp, lit, when

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class EnsembleSettings:
    """Hyperparameters. ``penalty`` is the L1 weight relative to the summed (not mean) log loss."""

    trees: int = 60
    depth: int = 3
    min_leaf_rows: int = 2
    shrinkage: float = 0.2
    row_share: float = 0.7
    feature_share: float = 0.6
    penalty: float = 0.5
    seed: int = 0


@dataclass(frozen=True, order=True)
class Condition:
    feature: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule, features: Features | Column) -> np.ndarray | Column:
    """Return whether each row meets all conditions, given named arrays or a struct column."""
    return reduce(
        operator.and_, ((features[c.feature] > c.threshold) == c.is_above for c in rule)
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Classifier whose logit for label 1 is ``intercept`` plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, features: Column) -> Column:
        terms = [
            when(holds(r, features), w).otherwise(0.0) for r, w in self.weights.items()
        ]
        logits = aggregate(array(lit(self.intercept), *terms), lit(0.0), _add)
        return 1 / (1 + exp(-logits))

    def __str__(self) -> str:
        by_magnitude = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        rules = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in by_magnitude
        ]
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def _add(total: Column, term: Column) -> Column:
    return total + term


def fit_rule_ensemble(
    features: Features,
    labels: np.ndarray,
    settings: EnsembleSettings = EnsembleSettings(),
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels, falling back to their smoothed mean if no rules are found."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    rules = _distinct(_boosted_rules(features, labels, prior, settings), features)
    if not rules:
        return RuleEnsemble(prior, {})
    matrix = np.column_stack([holds(rule, features) for rule in rules])
    intercept, *weights = lasso_logistic(matrix, labels, settings.penalty).tolist()
    return RuleEnsemble(
        intercept, {r: w for r, w in zip(rules, weights, strict=True) if w}
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _boosted_rules(
    features: Features, labels: np.ndarray, prior: float, settings: EnsembleSettings
) -> Iterator[Rule]:
    rng = np.random.default_rng(settings.seed)
    logits = np.full(len(labels), prior)
    for _ in range(settings.trees):
        probability = _sigmoid(logits)
        residual = labels - probability
        hessian = probability * (1 - probability)
        sampled_features = [
            name for name in features if rng.random() < settings.feature_share
        ]
        nodes = [((), np.flatnonzero(rng.random(len(labels)) < settings.row_share))]
        while nodes:
            path, rows = nodes.pop()
            gradient_stats = residual[rows], hessian[rows]
            splits = [
                (*_best_split(features[name][rows], *gradient_stats, settings), name)
                for name in (sampled_features if len(path) < settings.depth else ())
            ]
            gain, threshold, name = max(splits, default=(0.0, 0.0, ""))
            if gain > 0:
                for is_above in (False, True):
                    rule = (*path, Condition(name, is_above, threshold))
                    nodes.append((rule, rows[holds(rule, features)[rows]]))
                    yield rule
            elif path:
                leaf_value = residual[rows].sum() / (hessian[rows].sum() + 1)
                logits[holds(path, features)] += settings.shrinkage * leaf_value


def _best_split(
    values: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
    settings: EnsembleSettings,
) -> tuple[float, float]:
    """Return the best split's second-order log-likelihood gain and its threshold."""
    order = np.argsort(values)
    values = values[order]
    cum_grad = np.cumsum(residual[order])
    cum_hess = np.cumsum(hessian[order])
    splits = np.flatnonzero(np.diff(values))
    splits = splits[
        np.minimum(splits + 1, len(values) - splits - 1) >= settings.min_leaf_rows
    ]
    if not len(splits):
        return 0.0, 0.0
    gains = cum_grad[splits] ** 2 / (cum_hess[splits] + 1) - cum_grad[-1] ** 2 / (
        cum_hess[-1] + 1
    )
    gains += (cum_grad[-1] - cum_grad[splits]) ** 2 / (
        cum_hess[-1] - cum_hess[splits] + 1
    )
    best = splits[gains.argmax()]
    return float(gains.max()), float(values[best : best + 2].mean())


def _distinct(rules: Iterator[Rule], features: Features) -> Sequence[Rule]:
    """Deduplicate rules that match identical or complementary rows, keeping the shortest."""
    rules_by_mask = {}
    for rule in sorted(set(rules), key=lambda rule: (len(rule), rule)):
        mask = holds(rule, features)
        rules_by_mask.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    return list(rules_by_mask.values())


def lasso_logistic(
    matrix: np.ndarray, labels: np.ndarray, penalty: float, max_iter: int = 300
) -> np.ndarray:
    """Fit an L1-regularised logistic regression by coordinate descent.

    Returns the unpenalised intercept followed by one weight per boolean column of ``matrix``.
    """
    nonzero_rows = [
        np.arange(len(labels)),
        *(np.flatnonzero(column) for column in matrix.T),
    ]
    weights = np.zeros(len(nonzero_rows))
    logits = np.zeros(len(labels))
    for iteration in range(max_iter):
        # Most iterations only update the active set of nonzero weights.
        is_full_pass = iteration % 10 == 0
        previous_weights = weights.copy()
        for j in range(len(nonzero_rows)) if is_full_pass else np.flatnonzero(weights):
            rows = nonzero_rows[j]
            probability = _sigmoid(logits[rows])
            hessian = (probability * (1 - probability)).sum() + 1e-6
            target = weights[j] + (labels[rows] - probability).sum() / hessian
            target = np.sign(target) * max(
                abs(target) - (penalty if j else 0) / hessian, 0
            )
            step = np.clip(target - weights[j], -1, 1)
            weights[j] += step
            logits[rows] += step
        if is_full_pass and np.abs(weights - previous_weights).max() < 1e-3:
            break
    return weights
