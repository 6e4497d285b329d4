"""Interpolated modified Kneser-Ney language models (Chen and Goodman, 1998), stored as a table of counts.

The models predict UTF-8 bytes, so they need no vocabulary and work with any script. When a word repeats
the previous word, its bytes are encoded with a separate symbol set for each consecutive repeat.
Otherwise, a text that keeps repeating one common word would get a low perplexity.

Each n-gram is packed into a long using 12 bits per symbol, with the last symbol in the lowest bits. No
symbol is 0, so n-grams of all orders can share a column, and shifting right by 12 bits gives the context.

Training and scoring both take a ``text`` column and a string ``model`` column identifying the model that
the text belongs to. Neither may be null.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    expr,
    lit,
    octet_length,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from silverreel.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_bytes,
)
from silverreel.llm.corpus import limit_arrow_batch_size, materialize_lookup
from silverreel.operators.conform import union_all
from silverreel.workspace import materialize

ORDER = 4

_BITS_PER_SYMBOL = 12
_REPEAT_LEVELS = 15
# One symbol per byte value and repeat level, plus a boundary symbol for the start and end of a text.
SYMBOLS = _BOUNDARY = 256 * _REPEAT_LEVELS + 1

_MAX_BATCH_BYTES = 1 << 20
_BLOCK_BYTES = 16 << 20


def encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode the texts as one flat symbol array, and return it with the offset of each text."""
    data, offsets = to_byte_buffer(texts)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (data[:-1] <= 0x20) & (data[1:] > 0x20)
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = to_binary_array(data, word_offsets)

    is_repeat = np.zeros(len(word_offsets), bool)
    is_repeat[1:-1] = pc.equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    is_repeat[np.searchsorted(word_offsets, offsets)] = False
    word_indices = np.arange(len(words))
    repeat_levels = np.minimum(
        word_indices - np.maximum.accumulate(np.where(is_repeat[:-1], 0, word_indices)),
        _REPEAT_LEVELS - 1,
    )
    return (
        np.repeat((256 * repeat_levels + 1).astype(np.uint16), np.diff(word_offsets))
        + data,
        offsets,
    )


def _ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each symbol and end-of-text marker, and the offset of each text."""
    symbols, offsets = encode_symbols(texts)
    symbols = np.insert(symbols, offsets[1:], _BOUNDARY)
    lengths = np.diff(offsets) + 1
    offsets = lengths_to_offsets(lengths)
    ngrams = np.zeros(len(symbols), np.int64)
    for lag in reversed(range(order)):
        lagged_symbols = np.roll(symbols, lag)
        lagged_symbols[concat_ranges(offsets[:-1], np.minimum(lengths, lag))] = (
            _BOUNDARY
        )
        ngrams <<= _BITS_PER_SYMBOL
        ngrams |= lagged_symbols
    return ngrams, offsets


def _suffix_mask(length: int) -> int:
    """Return the bitmask that selects the last ``length`` symbols of an n-gram."""
    return (1 << _BITS_PER_SYMBOL * length) - 1


def _discount(count: int) -> Column:
    """Estimate the discount for a count of 1, 2 or 3+, falling back to ``count / 2`` if the data is too sparse."""
    count_of_counts = {
        frequency: count_if(col("count") == frequency) for frequency in range(1, 5)
    }
    absolute_discount = try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    estimate = count - (count + 1) * absolute_discount * try_divide(
        count_of_counts[count + 1], count_of_counts[count]
    )
    return when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)


def train(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """Count the n-grams in ``texts``. Returns one row per ``model`` and ``gram``, across all orders.

    ``mass`` is the discounted count of the n-gram. If it is the context of other n-grams, ``total`` is
    the sum of their counts and ``spare`` is the sum of their discounts (the backoff mass). Lower orders
    use continuation counts: the number of distinct symbols that precede the n-gram.
    """
    if not 1 <= order <= 63 // _BITS_PER_SYMBOL:
        raise ValueError(f"the order must be from 1 to {63 // _BITS_PER_SYMBOL}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model in pc.unique(batch["model"]):
                for chunk in rebatch_by_bytes(
                    [batch.filter(pc.equal(batch["model"], model))],
                    "text",
                    _MAX_BATCH_BYTES,
                ):
                    ngrams, counts = pc.value_counts(
                        _ngrams(chunk["text"], order)[0]
                    ).flatten()
                    yield pa.record_batch(
                        {
                            "model": pa.repeat(model, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    texts = limit_arrow_batch_size(texts.select("model", "text"))
    partial_counts = texts.mapInArrow(
        count_ngrams, "model string, gram long, count long"
    )
    counts_by_order = {
        order: materialize(
            partial_counts.groupBy("model", "gram").agg(F.sum("count").alias("count"))
        )
    }
    for length in reversed(range(1, order)):
        suffix = col("gram").bitwiseAND(_suffix_mask(length)).alias("gram")
        counts_by_order[length] = (
            counts_by_order[length + 1].groupBy("model", suffix).count()
        )
    counts = materialize(
        union_all(
            [
                df.withColumn("length", lit(length))
                for length, df in counts_by_order.items()
            ]
        )
    )

    discounts = counts.groupBy("model", "length").agg(
        array(*map(_discount, (1, 2, 3))).alias("discounts")
    )
    ngram_row_sql = "struct(gram, count - discount AS mass, 0D AS total, 0D AS spare)"
    context_row_sql = f"struct(shiftright(gram, {_BITS_PER_SYMBOL}) AS gram, 0D AS mass, double(count) AS total, discount AS spare)"
    return (
        counts.join(materialize_lookup(discounts), ["model", "length"])
        .withColumn("discount", expr("discounts[int(least(count, 3)) - 1]"))
        .selectExpr("model", f"inline(array({ngram_row_sql}, {context_row_sql}))")
        .groupBy("model", "gram")
        .agg(*(F.sum(name).alias(name) for name in ("mass", "total", "spare")))
    )


class _NgramCounts:
    """In-memory lookup table of the model counts needed to score one block of texts."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by("gram")
        self._grams = np.append(rows["gram"].to_numpy(), np.iinfo(np.int64).max)
        self._mass, self._total, self._spare = (
            np.append(rows[name], 0.0) for name in ("mass", "total", "spare")
        )

    def _find(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the row index of each n-gram, or -1 (the all-zero sentinel row) for unseen n-grams."""
        indices = np.searchsorted(self._grams, ngrams)
        return np.where(self._grams[indices] == ngrams, indices, -1)

    def probabilities(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the conditional probability of each n-gram's last symbol, interpolated from a uniform base."""
        probability = np.full(len(ngrams), 1 / SYMBOLS)
        for length in range(1, order + 1):
            suffixes = ngrams & _suffix_mask(length)
            context_indices = self._find(suffixes >> _BITS_PER_SYMBOL)
            numerator = (
                self._mass[self._find(suffixes)]
                + self._spare[context_indices] * probability
            )
            total = self._total[context_indices]
            np.divide(numerator, total, out=probability, where=total > 0)
        return probability


def compute_perplexities(
    texts: DataFrame,
    counts: DataFrame,
    order: int = ORDER,
    alike: Sequence[str] = (),
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Replace ``text`` with its per-symbol ``perplexity`` under the ``counts`` of its ``model``.

    The model is never collected or broadcast. Texts are hash-partitioned into blocks of about
    ``block_bytes``. Each block's distinct n-grams are joined to the counts, and the matches are cogrouped
    with the block, so an n-gram costs one row per block regardless of its frequency. Texts in a block
    have the same values in the ``alike`` columns, such as language, which reduces the number of distinct
    n-grams. A model with no counts yields a perplexity of ``SYMBOLS``.
    """
    passthrough_cols = [name for name in texts.columns if name != "text"]
    schema = texts.select(
        *passthrough_cols, lit(0.0).alias("perplexity")
    ).schema.toNullable()

    def build_lookup_keys(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        chunks = rebatch_by_bytes(block.to_batches(), "text", _MAX_BATCH_BYTES)
        ngrams = np.unique(
            np.concatenate(
                [pc.unique(_ngrams(chunk["text"], order)[0]) for chunk in chunks]
            )
        )
        suffixes = np.unique(
            np.concatenate(
                [ngrams & _suffix_mask(length) for length in range(1, order + 1)]
            )
        )
        required_ngrams = np.union1d(suffixes, suffixes >> _BITS_PER_SYMBOL)
        model, block_id = (pa.repeat(value, len(required_ngrams)) for value in key)
        return pa.table({"model": model, "_block": block_id, "gram": required_ngrams})

    def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        ngram_counts = _NgramCounts(block_counts)
        mean_log_probs = []
        for chunk in rebatch_by_bytes(block.to_batches(), "text", _MAX_BATCH_BYTES):
            ngrams, offsets = _ngrams(chunk["text"], order)
            encoded = pc.dictionary_encode(ngrams)
            log_probs = np.log(
                ngram_counts.probabilities(encoded.dictionary.to_numpy(), order)
            )[encoded.indices.to_numpy()]
            mean_log_probs.append(
                np.add.reduceat(log_probs, offsets[:-1]) / np.diff(offsets)
            )
        return block.select(passthrough_cols).append_column(
            "perplexity", pa.array(np.exp(-np.concatenate(mean_log_probs)))
        )

    row_bytes = octet_length("text").cast("long") + 64
    blocks_per_group = texts.groupBy("model", *alike).agg(
        ceil(F.sum(row_bytes) / block_bytes).alias("_blocks")
    )
    blocks = (
        limit_arrow_batch_size(texts)
        .join(materialize_lookup(blocks_per_group), ["model", *alike])
        .select(
            *texts.columns,
            xxhash64(*alike, pmod(xxhash64(*texts.columns), "_blocks")).alias("_block"),
        )
        .groupBy("model", "_block")
    )
    matched_counts = blocks.applyInArrow(
        build_lookup_keys, "model string, _block long, gram long"
    ).join(counts, ["model", "gram"])
    return blocks.cogroup(matched_counts.groupBy("model", "_block")).applyInArrow(
        score_block, schema
    )
