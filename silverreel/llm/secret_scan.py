"""Detect credentials in text using regex patterns and Shannon entropy.

Three patterns match assignments such as ``password=...``, cloud access keys and long hex strings.
In addition, every long run of token characters is a candidate for entropy detection. Each candidate
is scanned with a sliding window once per character class, and spans that reach the class's entropy
threshold are reported unless the candidate is allow-listed. The allow-list never suppresses a
pattern match, and one secret can produce multiple spans.

Each text is scanned in full and independently, so no shuffle is needed. Null and empty texts have no
secrets, duplicate rows produce the same spans, and no other column is read.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length

from silverreel.llm.corpus import limit_arrow_batch_size, null_to_empty

# Kind -> (regex whose only capture group is the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Kind -> (character class, minimum window entropy in bits per character).
CHARACTER_CLASSES = {
    "entropy_hex": ("0-9a-fA-F", 3.0),
    "entropy_base36": ("A-Z0-9", 3.5),
    "entropy_base64": ("A-Za-z0-9+/_-", 3.8),
}
ENTROPY_WINDOW_SIZE = 20

# Tie-break order for spans with the same start offset.
KINDS = [*PATTERNS, *CHARACTER_CLASSES]

# Known high-entropy false positives: UUIDs, subresource integrity hashes, placeholders and
# alphabets, and identifiers or paths made of words and numbers.
ALLOW_LIST = (
    r"(?:.*[/_-])?[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}/?",
    r"sha(?:1|256|384|512)-.*",
    r"(?i:.*(?:example|placeholder|xxxxxx|abcdefgh|01234567).*)",
    r"(?:(?:[A-Z]?[a-z]++(?:[A-Z][a-z]++)*+|[A-Z]*+)[0-9]*+(?:[+/_-]|\Z))++",
)

_CANDIDATE_PATTERN = f"[A-Za-z0-9+/_-]{{{ENTROPY_WINDOW_SIZE},}}"
_ENTROPY_TERMS = [
    count * math.log2(count) if count else 0.0
    for count in range(ENTROPY_WINDOW_SIZE + 2)
]


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    match_start: int


def window_entropies(token: str) -> Iterator[float]:
    """Yield the entropy in bits of each sliding window of ``token``, updating only two counts per step."""
    counts, term_sum = Counter(), 0.0

    def update_count(character: str, delta: int) -> float:
        previous_count = counts[character]
        counts[character] = previous_count + delta
        return _ENTROPY_TERMS[previous_count + delta] - _ENTROPY_TERMS[previous_count]

    for end, character in enumerate(token, 1):
        term_sum += update_count(character, 1)
        if end >= ENTROPY_WINDOW_SIZE:
            yield math.log2(ENTROPY_WINDOW_SIZE) - term_sum / ENTROPY_WINDOW_SIZE
            term_sum += update_count(token[end - ENTROPY_WINDOW_SIZE], -1)


def _find_high_entropy_spans(token: str, min_entropy: float) -> list[list[int]]:
    """Merge high-entropy windows into spans, including any gap, prefix or suffix shorter than a window."""
    spans: list[list[int]] = []
    for start, entropy in enumerate(window_entropies(token)):
        if entropy >= min_entropy:
            end = (
                start + ENTROPY_WINDOW_SIZE
                if start + 2 * ENTROPY_WINDOW_SIZE <= len(token)
                else len(token)
            )
            if spans and start < spans[-1][1] + ENTROPY_WINDOW_SIZE:
                spans[-1][1] = end
            else:
                spans.append([start if start >= ENTROPY_WINDOW_SIZE else 0, end])
    return spans


class _Scanner:
    def __init__(self, allow_list: Sequence[str]) -> None:
        self._allowed = [re.compile(pattern) for pattern in allow_list]
        self._any_sign = "|".join(
            [*(pattern for pattern, _ in PATTERNS.values()), _CANDIDATE_PATTERN]
        )

    def _random_spans(self, text: str) -> Iterator[Span]:
        for candidate in re.finditer(_CANDIDATE_PATTERN, text):
            if any(pattern.fullmatch(candidate[0]) for pattern in self._allowed):
                continue
            for kind, (char_class, min_entropy) in CHARACTER_CLASSES.items():
                for run in re.finditer(
                    f"[{char_class}]{{{ENTROPY_WINDOW_SIZE},}}", candidate[0]
                ):
                    offset = candidate.start() + run.start()
                    for start, end in _find_high_entropy_spans(run[0], min_entropy):
                        yield Span(kind, offset + start, offset + end, offset + start)

    def _spans(self, text: str) -> list[Span]:
        spans = [
            Span(kind, *match.span(1), match.start())
            for kind, (pattern, min_length) in PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        # Skip entropy spans that are already fully covered by spans of narrower character classes.
        covered = bytearray(len(text))
        for span in self._random_spans(text):
            if 0 in covered[span.start : span.end]:
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                spans.append(span)
        return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans of each text. A vectorised regex prefilter skips texts that cannot match."""
        candidate_flags = pc.match_substring_regex(texts, self._any_sign).to_pylist()
        return [
            self._spans(texts[i].as_py()) if flagged else []
            for i, flagged in enumerate(candidate_flags)
        ]


def _mask_spans(text: str, spans: Sequence[Span], mask: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], mask]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def secret_spans(text: Column | str, allow_list: Sequence[str] = ALLOW_LIST) -> Column:
    """Return the secret spans in ``text`` as an array of structs, sorted by start and kind.

    Each struct has ``kind``, ``start``, ``end`` and ``match_start``. Offsets are zero-based code point
    positions and ``end`` is exclusive. For assignments, the value begins at ``start`` and the keyword
    at ``match_start``; for all other kinds the two are equal.
    Candidates that fully match a regex in ``allow_list`` are excluded from the entropy check.
    """
    scanner = _Scanner(allow_list)
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "match_start": pa.int64(),
        }
    )

    @arrow_udf("array<struct<kind: string, start: long, end: long, match_start: long>>")
    def find_secrets(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.scan(texts), pa.list_(span_type))

    return find_secrets(null_to_empty(text))


def scan_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Return one row per document with its ``doc_id`` and the detected spans in ``secrets``."""
    return limit_arrow_batch_size(docs).select(
        "doc_id", secret_spans("text", allow_list).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame, mask: str = "<redacted>", allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``mask`` and update ``n_chars`` if present.

    Documents without secrets and all other columns are left unchanged.
    """
    scanner = _Scanner(allow_list)

    @arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        results = zip(texts, scanner.scan(texts))
        return pa.array(
            [
                _mask_spans(text.as_py(), spans, mask) if spans else None
                for text, spans in results
            ],
            pa.string(),
        )

    redacted = redact_or_null(null_to_empty("text"))
    updates = {"text": redacted, "n_chars": length(redacted)}
    return limit_arrow_batch_size(docs).withColumns(
        {
            name: coalesce(new_value, name)
            for name, new_value in updates.items()
            if name in docs.columns
        }
    )
