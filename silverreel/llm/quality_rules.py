"""Interpretable quality rules, learned from labelled documents by sequential covering.

As in IREP (Fürnkranz and Widmer, 1994), a rule is grown on two thirds of the examples, one threshold
at a time, and pruned on the remaining third. The examples it covers are then removed, and this repeats
until no acceptable rule is found. The rules compile to one ``CASE WHEN`` over the text statistics, so
applying them is a single scan in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when, xxhash64

from silverreel.llm.corpus import materialize_lookup
from silverreel.llm.text_statistics import MEASURES, text_statistics

MAX_EXAMPLES = 20_000

# Reject documents that are too short or too repetitive, regardless of the learned rules.
BASE_FAILURE_PREDICATE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


class Condition(NamedTuple):
    measure: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold!r}"

    def holds(self, value: np.ndarray | Column) -> np.ndarray | Column:
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _coverage_mask(rule: Rule, examples: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.holds(examples[condition.measure]) for condition in rule]
    )


def _rounded_midpoint(low: float, high: float) -> float:
    """Return a number with few significant digits near the midpoint of two adjacent values."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        float(low),
    )


def _find_best_condition(examples: np.ndarray) -> Condition | None:
    """Return the condition with the highest FOIL gain for the ``bad`` class, or None if no gain is positive."""
    best = None
    best_gain = 0.0
    total_bad = examples["bad"].sum()
    for feature in examples.dtype.names[1:]:
        values, bins = np.unique(examples[feature], return_inverse=True)
        below = np.cumsum(np.bincount(bins))[:-1]
        bad_below = np.cumsum(np.bincount(bins, examples["bad"]))[:-1]
        for above, covered, bad in (
            (False, below, bad_below),
            (True, len(examples) - below, total_bad - bad_below),
        ):
            gains = bad * (
                np.log(np.maximum(bad, 1) / covered) - np.log(total_bad / len(examples))
            )
            if gains.max(initial=0) > best_gain:
                split = gains.argmax()
                best = Condition(
                    feature, above, _rounded_midpoint(values[split], values[split + 1])
                )
                best_gain = gains[split]
    return best


def _grow_rule(examples: np.ndarray) -> Rule:
    """Add conditions until the rule covers only bad examples or no condition improves it."""
    rule: Rule = ()
    while 0 < examples["bad"].sum() < len(examples) and (
        condition := _find_best_condition(examples)
    ):
        rule += (condition,)
        examples = examples[_coverage_mask(rule, examples)]
    return rule


def _score_rule(rule: Rule, examples: np.ndarray) -> float:
    """Return the rule's precision for the ``bad`` class, scaled to [-1, 1] and smoothed towards 0 at low coverage."""
    is_bad = examples["bad"][_coverage_mask(rule, examples)]
    return (2 * is_bad.sum() - len(is_bad)) / (len(is_bad) + 2)


def learn_decision_list(examples: np.ndarray, seed: int = 0) -> list[Rule]:
    """Learn ordered rejection rules from a record array with the ``bad`` label first, followed by the features."""
    rules, rng = [], np.random.default_rng(seed)
    while examples["bad"].any():
        shuffled = rng.permutation(examples)
        shuffled = shuffled[np.argsort(~shuffled["bad"], kind="stable")]
        pruning_mask = np.arange(len(shuffled)) % 3 == 2
        unpruned_rule, held_out = (
            _grow_rule(shuffled[~pruning_mask]),
            shuffled[pruning_mask],
        )
        prefixes = [
            unpruned_rule[:length] for length in range(1, len(unpruned_rule) + 1)
        ]
        rule = max(
            prefixes, key=lambda prefix: _score_rule(prefix, held_out), default=None
        )
        if (
            rule is None
            or _score_rule(rule, held_out) < 0
            or _score_rule(rule, examples) < 0.5
        ):
            break
        rules.append(rule)
        examples = examples[~_coverage_mask(rule, examples)]
    return rules


def fit_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules that reject documents whose ``quality`` in ``labels`` is 0 and keep those labelled 1.

    At most ``max_examples`` labelled rows are sampled by id hash, and their features are collected to
    the driver. Null ids, null labels and documents with conflicting labels are excluded. Returns no
    rules if there are no bad examples.
    """
    consistent_labels = (
        labels.join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("lowest"), F.max("quality").alias("highest"))
        .filter("lowest = highest")
        .selectExpr("doc_id", "lowest = 0 AS bad")
    )
    sampled_labels = materialize_lookup(
        consistent_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    features = [
        expr(expression).cast("double").alias(name)
        for name, expression in MEASURES.items()
    ]
    rows = (
        text_statistics(
            docs.select("doc_id", "text").join(sampled_labels, "doc_id"),
            "doc_id",
            "bad",
        )
        .select(xxhash64("doc_id").alias("draw"), "bad", *features)
        .orderBy("draw", *MEASURES)
        .take(max_examples)
    )
    fields = [("bad", bool), *((name, float) for name in MEASURES)]
    return learn_decision_list(np.array([row[1:] for row in rows], fields))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a column with the text of the first rule that matches a row's text statistics, or null if none does."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        predicate = lit(True)
        for condition in rule:
            predicate &= condition.holds(expr(MEASURES[condition.measure]))
        case_expr = case_expr.when(predicate, " AND ".join(map(str, rule)))
    return case_expr


def apply_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each document's ``doc_id``, text statistics, ``base_failed``, rejecting ``rule``, and ``kept``.

    A null or empty text fails the base check. Each row is evaluated independently on its full text, so
    null ids and duplicate rows need no special handling. Other columns are ignored.
    """
    return (
        text_statistics(docs.select("doc_id", "text"), "doc_id")
        .withColumns(
            {
                "base_failed": expr(BASE_FAILURE_PREDICATE),
                "rule": first_matching_rule(rules),
            }
        )
        .withColumn("kept", expr("NOT base_failed AND rule IS NULL"))
    )
