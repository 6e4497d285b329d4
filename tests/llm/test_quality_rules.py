"""Test text metrics against a reference implementation, and learned rules on held-out examples."""

import random
from collections import Counter

import numpy as np

from silverreel.llm.quality_rules import (
    Condition,
    apply_rules,
    fit_rules,
    learn_decision_list,
)
from silverreel.llm.reports import rule_verdicts
from silverreel.workspace import create_local_df
from tests.llm.corpora import (
    edge_case_rows,
    make_df,
    generate_text,
    sample_rows,
    as_multiset,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id long, quality int"


def reference_quality_metrics(rows):
    for doc_id, text in rows:
        words, lines = split_words(text), [
            line for line in (text or "").split("\n") if split_words(line)
        ]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        counts = Counter(ngrams)
        n_repeat_words = len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(5)
            }
        )
        n_symbols = sum(char in "#*$%&|<>" for char in text or "")
        base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
        yield doc_id, len(words), sum(map(len, words)), n_symbols, len(lines) - len(
            set(lines)
        ), n_repeat_words, base_failed


def test_metrics_match_reference_on_edge_cases_and_random_text(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(
                ["a ", "b ", "a\n", "\n", "\r\n", "<é> ", " "], k=rng.randint(0, 60)
            )
        )
        for _ in range(200)
    ]
    rows = [*edge_case_rows(), *enumerate([*texts, "a a a a a", "a a a a a a"], 100)]
    assert as_multiset(
        apply_rules(make_df(spark, rows), []).select(BASE_COLUMNS).collect()
    ) == as_multiset(reference_quality_metrics(rows))


def test_learns_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    examples = np.zeros(
        8000,
        [("bad", bool), ("x", float), ("y", float), ("z", float), ("noise", float)],
    )
    for name in examples.dtype.names[1:]:
        examples[name] = rng.random(len(examples))
    true_labels = (examples["x"] > 0.7) & (examples["y"] <= 0.4) | (examples["z"] > 0.9)
    examples["bad"] = true_labels ^ (rng.random(len(examples)) < 0.03)
    rules = learn_decision_list(examples[:4000])
    held_out = examples[4000:]
    rejected = np.any(
        [
            np.all(
                [condition.holds(held_out[condition.measure]) for condition in rule],
                axis=0,
            )
            for rule in rules
        ],
        axis=0,
    )
    assert np.mean(rejected == true_labels[4000:]) > 0.985
    assert len(rules) <= 5


def test_reports_first_matching_rule_without_python_udfs(spark):
    mostly_uppercase = Condition("capital_share", True, 0.5)
    long_text = Condition("words", True, 100)
    docs = make_df(
        spark,
        [
            (1, generate_text(1, 200).upper()),
            (2, generate_text(2, 50).upper()),
            (3, generate_text(3, 200)),
            (4, "too short"),
        ],
    )
    result = apply_rules(docs, [(mostly_uppercase, long_text), (mostly_uppercase,)])
    assert sorted(result.select("doc_id", "rule", "kept").collect()) == [
        (1, "capital_share > 0.5 AND words > 100", False),
        (2, "capital_share > 0.5", False),
        (3, None, True),
        (4, None, False),
    ]
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_edge_case_labels_and_empty_tables_produce_no_rules(spark):
    labels = make_df(
        spark, [(4, 0), (4, 1), (5, None), (None, 0), (6, 1), (999, 0)], LABELS_SCHEMA
    )
    assert fit_rules(make_df(spark, edge_case_rows()), labels) == []
    assert fit_rules(make_df(spark, []), make_df(spark, [], LABELS_SCHEMA)) == []
    assert apply_rules(make_df(spark, []), []).collect() == []


def test_predicts_held_out_labels(spark, data_dir):
    labels = sample_rows(data_dir, "labels", "doc_id", "quality", size="sf0.1")
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    rules = fit_rules(
        docs, create_local_df(spark, labels[::2], LABELS_SCHEMA), max_examples=1000
    )
    held_out = create_local_df(spark, labels[1::2], LABELS_SCHEMA)
    predictions = apply_rules(docs.join(held_out, "doc_id", "semi"), rules).join(
        held_out, "doc_id"
    )
    assert (
        predictions.selectExpr("avg(int((rule IS NULL) = (quality = 1)))").first()[0]
        > 0.98
    )


def test_report_matches_reference_on_sample_data(spark, data_dir):
    rows = rule_verdicts(spark, f"{data_dir}/sf0.01").collect()
    assert as_multiset(row[:7] for row in rows) == as_multiset(
        reference_quality_metrics(sample_rows(data_dir, "documents", "doc_id", "text"))
    )
    assert all(row.kept == (not row.base_failed and row.rule is None) for row in rows)
