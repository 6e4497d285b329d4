"""Extract the main text of web pages by diffing each page against its nearest neighbours.

Pages on the same host with adjacent paths usually share a template. Their lines are aligned by longest
common subsequence (LCS), and shared lines are removed as template text. Ads and comments vary between
pages, so diffing cannot detect them; they are removed when the markup identifies them as boilerplate.

Pages are compared by line hashes only. Each host is ranked in blocks to tolerate arbitrary host skew.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    explode,
    expr,
    lower,
    regexp_extract,
    size,
    struct,
    xxhash64,
)

from silverreel.llm.corpus import limit_arrow_batch_size, null_to_empty
from silverreel.llm.page_lines import Line, select_article_lines, extract_page_lines
from silverreel.operators.ordered import with_window_columns

MAX_NEIGHBOUR_DISTANCE = 4

_PAGES_PER_BLOCK = 256
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"


def _lcs_lengths(own: Sequence[int], other: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``own`` and each prefix of ``other``."""
    lengths = np.zeros(len(other) + 1, np.int32)
    for item in own:
        lengths[1:] = np.maximum.accumulate(
            np.where(other == item, lengths[:-1] + 1, lengths[1:])
        )
    return lengths


def lcs_indices(own: Sequence[int], other: Sequence[int]) -> list[int]:
    """Return the indices in ``own`` of a longest common subsequence with ``other``.

    Items unique to one side are filtered out first, which makes two pages with the same template equal.
    Remaining differences are resolved in linear space with Hirschberg's algorithm (1975).
    """
    shared = set(own).intersection(other)
    positions = [position for position, item in enumerate(own) if item in shared]
    own, other = [own[position] for position in positions], [
        item for item in other if item in shared
    ]
    if len(own) <= 1 or own[: len(other)] == other[: len(own)]:
        return positions[: len(other)]
    mid = len(own) // 2
    other_array = np.array(other, np.uint64)
    split = int(
        np.argmax(
            _lcs_lengths(own[:mid], other_array)
            + _lcs_lengths(own[: mid - 1 : -1], other_array[::-1])[::-1]
        )
    )
    left_indices = lcs_indices(own[:mid], other[:split])
    right_indices = lcs_indices(own[mid:], other[split:])
    return [positions[index] for index in left_indices] + [
        positions[mid + index] for index in right_indices
    ]


def _fingerprint_page(page: str) -> dict:
    """Return a hash of each line, plus a hash of the non-boilerplate lines used to detect duplicate pages."""
    lines = extract_page_lines(page)
    hashes = np.array(
        [xxhash.xxh32_intdigest(line.text.encode()) for line in lines], np.uint32
    )
    content_hashes = hashes[np.array([not line.is_furniture for line in lines], bool)]
    return {"hashes": hashes.tobytes(), "content": xxhash.xxh32_digest(content_hashes)}


def _count_line_matches(own: bytes, partners: Sequence[bytes]) -> bytes:
    """Count, for each line of a page, the neighbouring pages that match it in an LCS alignment."""
    hashes = np.frombuffer(own, np.uint32).tolist()
    match_counts = bytearray(len(hashes))
    for neighbour in partners:
        for position in lcs_indices(
            hashes, np.frombuffer(neighbour, np.uint32).tolist()
        ):
            match_counts[position] += 1
    return bytes(match_counts)


def _is_template(line: Line, shares: int, partners: int) -> bool:
    """Return whether the line is template text, meaning at least half of the neighbours share it.

    Articles quote each other, so a line marked up as prose must match all neighbours, and there must be
    more than ``MAX_NEIGHBOUR_DISTANCE`` of them.
    """
    if line.is_declared_prose:
        return shares == partners > MAX_NEIGHBOUR_DISTANCE
    return shares > 0 and 2 * shares >= partners


def _extract_page_text(page: str, shares: bytes | None, partners: int | None) -> dict:
    lines = extract_page_lines(page)
    non_template_lines = [
        line
        for line in lines
        if not (shares and _is_template(line, shares[line.number], partners))
    ]
    article_lines = select_article_lines(
        [line for line in non_template_lines if not line.is_furniture]
    )
    return {
        "text": " ".join(line.text for line in article_lines),
        "n_template_lines": len(lines) - len(non_template_lines),
    }


def _align_pages(pages: DataFrame) -> DataFrame:
    """Return the neighbour count (``partners``) and per-line match counts (``shares``) of pages with neighbours."""

    @arrow_udf("struct<hashes: binary, content: binary>")
    def fingerprint_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            map(_fingerprint_page, html.to_pylist()),
            pa.struct({"hashes": pa.binary(), "content": pa.binary()}),
        )

    @arrow_udf("binary")
    def count_matches_udf(hashes: pa.Array, partners: pa.Array) -> pa.Array:
        return pa.array(
            map(_count_line_matches, hashes.to_pylist(), partners.to_pylist()),
            pa.binary(),
        )

    host = lower(regexp_extract("url", _URL_PATTERN, 1))
    path = regexp_extract("url", _URL_PATTERN, 2)
    fingerprints = pages.filter(host != "").select(
        host.alias("host"),
        path.alias("path"),
        "page",
        fingerprint_udf("html").alias("own"),
    )
    ranked = with_window_columns(
        fingerprints.distinct(), ["host"], ["path", "page"], before={"rank": "1"}
    )

    # A page near a block boundary is replicated to the adjacent block, where it serves only as a neighbour.
    block_ids = expr(
        f"sequence(greatest(rank - {MAX_NEIGHBOUR_DISTANCE}, 0) DIV {_PAGES_PER_BLOCK}, (rank + {MAX_NEIGHBOUR_DISTANCE}) DIV {_PAGES_PER_BLOCK})"
    )
    neighbour_window = (
        Window.partitionBy("host", "block")
        .orderBy("rank")
        .rowsBetween(-MAX_NEIGHBOUR_DISTANCE, MAX_NEIGHBOUR_DISTANCE)
    )
    neighbour_hashes_sql = "filter(nearest, other -> other.path != path AND other.own.content != own.content).own.hashes"
    return (
        ranked.withColumn("block", explode(block_ids))
        .withColumn(
            "nearest", collect_list(struct("path", "own")).over(neighbour_window)
        )
        .filter(f"block = rank DIV {_PAGES_PER_BLOCK}")
        .withColumn("others", expr(neighbour_hashes_sql))
        .filter("size(others) > 0")
        .select(
            "page",
            count_matches_udf("own.hashes", "others").alias("shares"),
            size("others").alias("partners"),
        )
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article ``text`` from each row of ``page_id``, ``url`` and ``html``.

    Text blocks are joined in page order with a single space. Also returns ``page_id``, ``url``,
    ``n_chars`` (the text length) and ``n_template_lines`` (the number of lines removed by diffing).

    Each page is compared with up to ``MAX_NEIGHBOUR_DISTANCE`` pages on either side of it within its host,
    ordered by path and query, then by id. Other versions of the same URL and pages with duplicate content
    are excluded. Pages with no neighbours, such as those with a null or hostless URL, are extracted using
    markup alone. Null html yields empty text. Duplicate rows get the same text, and other columns are ignored.
    """
    pages = limit_arrow_batch_size(pages).select(
        "page_id", "url", null_to_empty("html").alias("html")
    )
    pages = pages.withColumn(
        "page", struct("page_id", xxhash64("url", "html").alias("fingerprint"))
    )
    result_type = pa.struct({"text": pa.string(), "n_template_lines": pa.int64()})

    @arrow_udf("struct<text: string, n_template_lines: long>")
    def extract_text_udf(
        html: pa.Array, shares: pa.Array, partners: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                _extract_page_text,
                html.to_pylist(),
                shares.to_pylist(),
                partners.to_pylist(),
            ),
            result_type,
        )

    return (
        pages.join(_align_pages(pages), "page", "left")
        .select(
            "page_id",
            "url",
            extract_text_udf("html", "shares", "partners").alias("found"),
        )
        .selectExpr(
            "page_id",
            "url",
            "found.text",
            "bigint(length(found.text)) AS n_chars",
            "found.n_template_lines",
        )
    )
