"""Test the Kneser-Ney model against the textbook formulas, and the quality classifier built on it."""

import math
import re
from collections import Counter, defaultdict

import pytest

from silverreel.llm import kneser_ney
from silverreel.llm.quality import (
    classify_quality,
    drop_low_quality,
    select_trusted_ids,
)
from silverreel.workspace import create_local_df
from tests.llm.corpora import (
    edge_case_rows,
    make_df,
    generate_text,
    sample_rows,
    as_multiset,
)

BOUNDARY_TOKEN = "edge"


def ngrams(text, order):
    symbols, prev_word, repeat_count = [BOUNDARY_TOKEN] * (order - 1), None, 0
    for word in re.findall(rb"[^\x00-\x20]+[\x00-\x20]*|[\x00-\x20]+", text.encode()):
        prev_word, repeat_count = word, (
            min(repeat_count + 1, 14) if word == prev_word else 0
        )
        symbols += [(byte, repeat_count) for byte in word]
    symbols.append(BOUNDARY_TOKEN)
    return [
        tuple(symbols[start : start + order])
        for start in range(len(symbols) - order + 1)
    ]


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in ngrams(text, order))
        for length in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            for k in (1, 2, 3):
                ratio = (
                    count_of_counts[1]
                    / (count_of_counts[1] + 2 * count_of_counts[2])
                    * count_of_counts[k + 1]
                    / count_of_counts[k]
                    if count_of_counts[1] and count_of_counts[k]
                    else 0
                )
                estimate = k - (k + 1) * ratio
                self.discounts[length, k] = estimate if 0 < estimate < k else k / 2
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / kneser_ney.SYMBOLS
        )
        counts = self.after.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        discounts = {
            symbol: self.discounts[len(ngram), min(count, 3)]
            for symbol, count in counts.items()
        }
        return (
            counts.get(ngram[-1], 0)
            - discounts.get(ngram[-1], 0)
            + sum(discounts.values()) * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text):
        text_ngrams = ngrams(text, self.order)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in text_ngrams)
            / len(text_ngrams)
        )


@pytest.mark.parametrize("order", [1, 4, 5])
def test_perplexity_matches_reference_across_blocks(spark, order):
    corpora = {
        "a": [generate_text(seed) for seed in range(20)],
        "b": ["süß und süß süß süß sauer", ""],
        "untrained": [],
    }
    texts = [
        *(generate_text(seed, 40) for seed in range(15, 25)),
        "",
        "x",
        " süß süß ",
        "ka " * 30,
        "😀!",
    ]
    schema = "model string, text string"
    counts = kneser_ney.train(
        create_local_df(
            spark,
            [(m, text) for m, corpus in corpora.items() for text in corpus],
            schema,
        ),
        order,
    )
    eval_docs = create_local_df(
        spark,
        [(m, text, n) for m in corpora for n, text in enumerate(texts)],
        f"{schema}, number int",
    )
    rows = kneser_ney.compute_perplexities(
        eval_docs, counts, order, block_bytes=1000
    ).collect()
    models = {
        name: ReferenceKneserNeyModel(corpus, order) for name, corpus in corpora.items()
    }
    expected = {
        (name, n): model.perplexity(text)
        for name, model in models.items()
        for n, text in enumerate(texts)
    }
    assert len(rows) == len(expected)
    assert {(row.model, row.number): row.perplexity for row in rows} == pytest.approx(
        expected
    )


def test_predicts_held_out_labels(spark, data_dir):
    labels = sample_rows(data_dir, "labels", "doc_id", "quality")
    trusted_ids = select_trusted_ids(
        create_local_df(spark, labels[::2], "doc_id long, quality int")
    )
    predictions = classify_quality(
        spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"), trusted_ids
    ).collect()
    prediction_by_id = {row.doc_id: row.kept for row in predictions}
    confusion_matrix = Counter(
        (quality, prediction_by_id[doc_id]) for doc_id, quality in labels[1::2]
    )
    assert confusion_matrix[1, True] >= 0.98 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert (
        confusion_matrix[0, False]
        >= 0.9 * (confusion_matrix[0, True] + confusion_matrix[0, False])
        > 0
    )
    assert (
        len({row.threshold for row in predictions})
        == len({row.lang for row in predictions})
        > 1
    )


def test_trusted_ids_require_consistent_positive_labels(spark):
    labels = [(1, 1), (1, 1), (2, 1), (2, 0), (3, None), (4, 1), (4, None), (None, 1)]
    assert as_multiset(
        select_trusted_ids(
            create_local_df(spark, labels, "doc_id long, quality int")
        ).collect()
    ) == [(1,), (4,)]


def test_drops_low_quality_documents_and_handles_edge_cases(spark):
    high_quality = [
        (100 + seed, generate_text(seed), lang)
        for seed in range(40)
        for lang in ("xx", None)
    ]
    # These texts are deliberately corrupted. The copy in a language with no trusted text cannot be classified.
    low_quality = [
        (200, generate_text(200).upper(), "xx"),
        (201, "karen " * 200, None),
        (None, generate_text(202).replace(" ", " | "), "xx"),
    ]
    unclassified = [(200, generate_text(200).upper(), "other")]
    edge_cases = [(doc_id, text, "xx") for doc_id, text in edge_case_rows()]
    fluent = [row for row in edge_cases if row[0] in (None, 4, 5, -8) and row[1]]
    docs = make_df(
        spark,
        high_quality + low_quality + unclassified + edge_cases,
        "doc_id long, text string, lang string",
    )
    result = drop_low_quality(docs, spark.range(100, 140).toDF("doc_id"))
    assert result.columns == docs.columns
    assert as_multiset(
        result.select("doc_id", "text", "lang").collect()
    ) == as_multiset(high_quality + unclassified + fluent)


def test_empty_tables(spark):
    empty_trusted_ids = spark.range(0).toDF("doc_id")
    schema = "doc_id long, text string, lang string"
    assert (
        classify_quality(make_df(spark, [], schema), empty_trusted_ids).collect() == []
    )
    [row] = classify_quality(
        make_df(spark, [(1, "text", "xx")], schema), empty_trusted_ids
    ).collect()
    assert row.kept and row.threshold is None
