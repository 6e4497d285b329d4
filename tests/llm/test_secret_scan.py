"""Test secret scanning. All credentials in this file are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from silverreel.llm.reports import secret_findings
from silverreel.llm.secret_scan import (
    ENTROPY_WINDOW_SIZE,
    redact_secrets,
    scan_secrets,
    window_entropies,
)
from tests.llm.corpora import (
    edge_case_rows,
    make_df,
    generate_text,
    sample_rows,
    as_multiset,
)

RANDOM_KEY = "q7Zp2Lx9Vb4Nw8Rt3Ky6Hs1Md5Fg0Jc"


def detect_secrets(spark, texts, **options):
    rows = scan_secrets(make_df(spark, list(enumerate(texts))), **options).collect()
    return [
        [(span.kind, texts[row.doc_id][span.start : span.end]) for span in row.secrets]
        for row in sorted(rows)
    ]


def test_incremental_entropy_matches_per_window_computation():
    token = "".join(random.Random(1).choices("abcdef012", k=200)) + "z" * 50
    windows = [
        Counter(token[start : start + ENTROPY_WINDOW_SIZE])
        for start in range(len(token) - ENTROPY_WINDOW_SIZE + 1)
    ]
    expected = [
        -sum(
            n / ENTROPY_WINDOW_SIZE * math.log2(n / ENTROPY_WINDOW_SIZE)
            for n in counts.values()
        )
        for counts in windows
    ]
    assert list(window_entropies(token)) == pytest.approx(expected, abs=1e-9)


def test_patterns_match_and_enforce_minimum_lengths(spark):
    cases = {
        "é😀 API_Key' : 'abc.def' token=short": [("assign", "abc.def")],
        "AKIA" + "A" * 15 + " AKIA" + "B" * 16: [("access", "AKIA" + "B" * 16)],
        "a" * 23 + " " + "b" * 24: [("hex", "b" * 24)],
        "secret=" + "c" * 24: [("assign", "c" * 24), ("hex", "c" * 24)],
        f"token={RANDOM_KEY}": [("assign", RANDOM_KEY), ("entropy_base64", RANDOM_KEY)],
        "token=token=abcdef": [("assign", "token=abcdef")],
        "toKen=abcdefg paſſword=abcdefg": [],
    }
    assert detect_secrets(spark, list(cases)) == list(cases.values())


def test_entropy_scan_detects_each_charset_and_flags_only_high_entropy_span(spark):
    texts = [
        f"use {RANDOM_KEY} here",
        "9F3A7C1E5B8D2046ACE97",
        "K7Q2M9X4T1ZR8WV5N3HB",
        "z1" * 60 + RANDOM_KEY + "z1" * 60,
    ]
    *standalone_findings, [(_, embedded_match)] = detect_secrets(spark, texts)
    assert standalone_findings == [
        [("entropy_base64", RANDOM_KEY)],
        [("entropy_hex", texts[1])],
        [("entropy_base36", texts[2])],
    ]
    assert (
        RANDOM_KEY in embedded_match
        and len(embedded_match) < len(RANDOM_KEY) + ENTROPY_WINDOW_SIZE
    )


def test_detects_random_keys_with_high_recall(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(300)
    ]
    assert sum(bool(spans) for spans in detect_secrets(spark, keys)) >= 294


def test_allow_list_suppresses_entropy_findings_but_not_pattern_matches(spark):
    non_secrets = [
        "3f9a7c1e-5b8d-4046-ace9-7d2b6f08c351",
        f"sha256-{RANDOM_KEY}",
        "docs/QuickBrownFoxJumps/over_lazy-dog42",
    ]
    assert detect_secrets(spark, [*non_secrets, generate_text(1, 2000)]) == [
        [],
        [],
        [],
        [],
    ]
    assert detect_secrets(
        spark, [RANDOM_KEY, f"token={RANDOM_KEY}"], allow_list=["q7Z.*"]
    ) == [[], [("assign", RANDOM_KEY)]]


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(spark):
    clean_rows = [(doc_id, text, 77) for doc_id, text in edge_case_rows()]
    rows_with_secrets = [
        (20, f"é token={'ab12' * 8} and {RANDOM_KEY}.", None),
        (21, "x " * 500_000 + "passwd: hunter22", 1),
    ]
    docs = make_df(
        spark, clean_rows + rows_with_secrets, "doc_id long, text string, n_chars long"
    )
    result = redact_secrets(docs, mask="#")
    assert result.dtypes == docs.dtypes
    expected = clean_rows + [
        (20, "é token=# and #.", 16),
        (21, "x " * 500_000 + "passwd: #", 1_000_009),
    ]
    assert as_multiset(
        result.select("doc_id", "text", "n_chars").collect()
    ) == as_multiset(expected)


def test_empty_table(spark):
    assert (
        scan_secrets(make_df(spark, [])).collect()
        == redact_secrets(make_df(spark, [])).collect()
        == []
    )


def test_report_lists_full_matches_ordered_by_start_offset(spark, tmp_path):
    # These credentials are fake.
    cases = [
        ("é😀 API_Key' : 'abc.def' token=short", "assign:3:22", ""),
        ("secret=" + "c" * 24, "assign:0:31,hex:7:31", ""),
        ("b" * 23 + "apikey=AKIA" + "B" * 16, "hex:0:24,assign:23:50,access:30:50", ""),
        ("AKIA" + "B" * 16 + "TOKEN=abcdef", "access:0:25,assign:20:32", ""),
        (f"token={RANDOM_KEY}", "assign:0:37", ",entropy_base64:6:37"),
        (None, "", ""),
    ]
    docs = make_df(spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (
            doc_id,
            *map(pattern_spans.count, ["assign", "access", "hex"]),
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            pattern_spans + entropy_spans,
        )
        for doc_id, (_, pattern_spans, entropy_spans) in enumerate(cases)
    ]
    assert as_multiset(secret_findings(spark, str(tmp_path)).collect()) == as_multiset(
        expected
    )


def test_report_matches_regex_reference_on_sample_data(spark, data_dir):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", f"(?ai){assign_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    expected = []
    for doc_id, text in sample_rows(data_dir, "documents", "doc_id", "text"):
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_length) in enumerate(patterns)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        serialized = ",".join(span[2] for span in spans)
        counts = Counter(span[1] for span in spans)
        expected.append(
            (
                doc_id,
                counts[0],
                counts[1],
                counts[2],
                hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    assert any(row[1] for row in expected)
    assert as_multiset(
        secret_findings(spark, f"{data_dir}/sf0.01").drop("spans").collect()
    ) == as_multiset(expected)
