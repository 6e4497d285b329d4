"""Tests for substring deduplication against a brute-force window count."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from silverreel.llm import arrays, substrings
from silverreel.llm.reports import repeated_passages
from silverreel.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    edge_case_rows,
    make_df,
    generate_text,
    sample_rows,
    as_multiset,
    split_words,
)


def reference_substring_dedup(rows, window=35):
    def sliding_windows(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(
        ngram for _, text in rows for ngram in sliding_windows(split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        removed = {
            start + offset
            for start, ngram in enumerate(sliding_windows(words))
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_matches_reference(spark, rows, window=35, **options):
    result = remove_repeated_passages(make_df(spark, rows), window, **options).collect()
    assert as_multiset(result) == as_multiset(reference_substring_dedup(rows, window))
    return {row.doc_id: row.n_removed for row in result}


def test_match_requires_full_window_and_ignores_whitespace(spark):
    long = generate_text("long", 35)
    short = generate_text("short", 34)
    repeated = generate_text("own", 40)
    rows = [
        (1, f"A {long} B {short} C"),
        (2, f"D {long.replace(' ', chr(9) + ' ')} E {short} F"),
        (3, f"{repeated} G {repeated}"),
    ]
    assert assert_matches_reference(spark, rows, bucket_bytes=100) == {
        1: 35,
        2: 35,
        3: 80,
    }


def test_handles_edge_cases_and_empty_input(spark):
    assert_matches_reference(spark, edge_case_rows())
    assert_matches_reference(spark, [(1, None), (2, "")])
    assert_matches_reference(spark, [])


@pytest.mark.parametrize("window", [1, 3, 9])
def test_tiny_vocabulary_over_many_buckets(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(0, 40))))
        for doc_id in range(200)
    ]
    assert_matches_reference(
        spark, [*rows, (200, "only here")], window, bucket_bytes=300
    )


def test_common_phrase_and_duplicate_documents_do_not_skew_buckets(spark):
    phrase = generate_text("phrase", 30)
    duplicate = generate_text("copied", 60)
    rows = [
        (
            n,
            (
                duplicate
                if n % 3 == 0
                else f"{generate_text(n, 8)} {phrase} {generate_text(f'{n} on', 8)}"
            ),
        )
        for n in range(4500)
    ]
    assert_matches_reference(spark, rows, bucket_bytes=20_000)

    def max_bucket_fraction(hot_minimisers):
        batch = pa.record_batch(
            {
                "owner": range(4500),
                "text_hash": range(4500),
                "text": [text for _, text in rows],
            }
        )
        sizes = [
            len(strings)
            for strings in substrings._build_bucket_payloads(
                batch, 35, 50, hot_minimisers
            )["strings"].to_pylist()
        ]
        return max(sizes) / sum(sizes)

    assert (
        max_bucket_fraction(substrings._find_hot_minimisers(make_df(spark, rows), 35))
        < 0.05
    )
    assert max_bucket_fraction(np.array([], np.uint64)) > 0.3


def test_distinguishes_windows_on_hash_collision(monkeypatch):
    hash_fns = iter(
        [lambda hashes, window: np.zeros(len(hashes), np.uint64), arrays.window_hashes]
    )
    monkeypatch.setattr(
        substrings,
        "window_hashes",
        lambda hashes, window: next(hash_fns)(hashes, window),
    )
    assert substrings._find_first_occurrences(
        np.array([1, 2, 3, 1, 2]), np.arange(4), 2
    ).tolist() == [0, 1, 2, 0]


def test_report_matches_reference_on_sample_data(spark, data_dir):
    expected = reference_substring_dedup(
        sample_rows(data_dir, "documents", "doc_id", "text")
    )
    expected_hashed = [
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in expected
    ]
    assert as_multiset(
        repeated_passages(spark, f"{data_dir}/sf0.01").collect()
    ) == as_multiset(expected_hashed)
