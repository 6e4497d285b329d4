"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

Instead of merging word by word, a task splits its texts into *segments* at guaranteed word boundaries
and encodes the distinct, uncached segments with a single pair occurrence index. The ``tokenizers``
library is used only to normalise and pre-tokenise segments that are not a single word of plain letters.

Token ids are stored as one binary value of little-endian unsigned 32-bit integers, the layout that
trainers memory-map. No shuffle is required. Null and empty texts produce no tokens, long texts are not
truncated, duplicate rows get the same ids, and ``doc_id`` is preserved even if null.
"""

from __future__ import annotations

import itertools
import json
import os
import pickle
import re
import string
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from silverreel.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    join_by_offsets,
    lengths_to_offsets,
    rebatch_by_bytes,
)
from silverreel.llm.corpus import limit_arrow_batch_size, select_texts
from silverreel.llm.pair_index import MergeRules, apply_merges

Batches = Iterator[pa.RecordBatch]

TOKEN_DTYPE = np.dtype("<u4")
MAX_BATCH_BYTES = 2 << 20

_CACHE_BYTES = 16 << 20

# Pre-tokenizer rules under which an alphabetic word ends at the first non-letter, and any word ends at whitespace.
_PRE_TOKENIZER_SPLITS = (
    {
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# A byte-level vocabulary maps these bytes to themselves, and the rest to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_CODEPOINT_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 256)
)


def read_vocabulary(tokenizer_file: str | None = None) -> dict[str, Any]:
    """The content of a tokenizer file, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    spec = json.loads(path.read_text(encoding="utf-8"))
    options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported = [option for option in options if spec["model"].get(option)]
    flags = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    ]
    unsupported += [
        flag for flag in flags if any(token[flag] for token in spec["added_tokens"])
    ]
    if spec["model"]["type"] != "BPE" or not spec["pre_tokenizer"]:
        unsupported.append("a model other than BPE over split words")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {spec['decoder']['type']}")
    if unsupported:
        raise ValueError(
            f"{path.name} uses what is not supported: {', '.join(unsupported)}"
        )
    return spec


class _PreTokenizer:
    """Splits text into words of unmerged symbols according to a tokenizer spec."""

    def __init__(self, spec: dict[str, Any]) -> None:
        model = spec["model"]
        self._rules = Tokenizer.from_str(
            json.dumps(
                {
                    **spec,
                    "added_tokens": [],
                    "model": {**model, "vocab": {}, "merges": []},
                }
            )
        )
        self._suffix = model.get("end_of_word_suffix") or ""
        self._ids = {
            token: token_id
            for token, token_id in model["vocab"].items()
            if len(token.removesuffix(self._suffix)) == 1
        }
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")

        split_config = spec["pre_tokenizer"].get(
            "pretokenizers", [spec["pre_tokenizer"]]
        )[0]
        self._knows_word_ends = any(
            rule.items() <= split_config.items() for rule in _PRE_TOKENIZER_SPLITS
        ) and all(re.fullmatch(r"[^\w\s]\S*", token) for token in self._added)
        self._ends_letters = np.zeros(256, bool)
        self._ends_letters[
            [ord(char) for char in set(string.punctuation).difference(*self._added)]
        ] = True

        # Fast path: map words of plain letters to symbols byte by byte, bypassing the library. A letter
        # counts as plain if the fast path's output matches the library's exactly.
        byte_to_codepoint = {
            byte: codepoint for codepoint, byte in _CODEPOINT_TO_BYTE.items()
        }
        characters = [chr(byte_to_codepoint.get(byte, byte)) for byte in range(256)]
        self._byte_ids = np.array(
            [
                [self._ids.get(char + suffix, -1) for char in characters]
                for suffix in ("", self._suffix)
            ]
        )
        self._lowers, self._trims = (
            self._words(probe) == self._words("a") for probe in ("A", " a")
        )
        letters = [letter for letter in map(chr, range(0x800)) if letter.isalpha()]
        probes = [f" {letter}a{letter}{letter}" for letter in letters]
        symbols, offsets = self._spell(pa.array(probes))
        probe_symbols = (word.tolist() for word in np.split(symbols, offsets[1:-1]))
        plain_letters = "".join(
            probe[1]
            for probe, word in zip(probes, probe_symbols)
            if self._words(probe) == [word]
        )
        self._plain_word = (
            f"^ ?[{plain_letters}]+$"
            if plain_letters and self._knows_word_ends
            else r"[^\s\S]"
        )

    def _words(self, text: str) -> list[list[int]]:
        """Pre-tokenise arbitrary text into symbol ids per word. Each added token becomes a single-symbol word."""
        words = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                words.append([self._added[part]])
                continue
            if (normalizer := self._rules.normalizer) is not None:
                part = normalizer.normalize_str(part)
            for word, _ in self._rules.pre_tokenizer.pre_tokenize_str(part):
                symbols = map(self._ids.get, (*word[:-1], word[-1] + self._suffix))
                words.append([symbol for symbol in symbols if symbol is not None])
        return words

    def _spell(self, plain_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        plain_words = pc.utf8_lower(plain_words) if self._lowers else plain_words
        data, offsets = to_byte_buffer(
            pc.ascii_ltrim(plain_words, " ") if self._trims else plain_words
        )
        symbols = self._byte_ids[0, data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._byte_ids[1, data[last_indices]]
        return symbols, offsets

    def word_ends(self, data: np.ndarray) -> np.ndarray:
        """Return the UTF-8 byte offsets of guaranteed word boundaries, where each side can be encoded independently."""
        if not self._knows_word_ends:
            return np.array([], np.int64)
        space_pos = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
        prev_byte = data[space_pos - 1]
        after_word = (prev_byte > 0x20) & (
            (prev_byte < 0x80) | ~np.isin(data[space_pos - 2], _UNICODE_SPACE_BYTES)
        )
        punct_pos = np.flatnonzero(self._ends_letters[data[1:]]) + 1
        prev_lower = data[punct_pos - 1] | 0x20
        return np.concatenate(
            (
                space_pos[after_word],
                punct_pos[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))],
            )
        )

    def split(
        self, segments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the segments' processing order, symbols, word offsets (in symbols) and segment offsets (in words)."""
        is_plain = pc.match_substring_regex(segments, self._plain_word).to_numpy(
            zero_copy_only=False
        )
        symbols, offsets = self._spell(segments.filter(is_plain))
        fallback = [
            self._words(segment) for segment in segments.filter(~is_plain).to_pylist()
        ]
        words = list(itertools.chain.from_iterable(fallback))
        return (
            np.argsort(~is_plain, kind="stable"),
            np.append(
                symbols, np.fromiter(itertools.chain.from_iterable(words), np.int64)
            ),
            lengths_to_offsets(
                np.append(np.diff(offsets), np.fromiter(map(len, words), np.int64))
            ),
            lengths_to_offsets(
                np.append(
                    np.ones(len(offsets) - 1, np.int64),
                    np.fromiter(map(len, fallback), np.int64),
                )
            ),
        )


class Encoder:
    """BPE encoder with a size-limited cache of token ids per segment."""

    def __init__(self, spec: dict[str, Any]) -> None:
        vocab = spec["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        self._merges = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._splitter = _PreTokenizer(spec)
        self._known = self._known_ids = pa.array([], pa.binary())

    def _rows_of(self, segments: pa.Array) -> np.ndarray:
        """Return the cache index of each segment, encoding and caching any misses. Segments must be distinct."""
        if self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        matches = pc.index_in(self._known, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        misses = np.flatnonzero(cache_indices < 0)
        order, symbols, word_offsets, segment_offsets = self._splitter.split(
            segments.take(misses).cast(pa.string())
        )
        ids, word_offsets = apply_merges(symbols, word_offsets, self._merges)
        cache_indices[misses[order]] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known, segments.take(misses[order])])
        self._known_ids = pa.concat_arrays(
            [
                self._known_ids,
                to_binary_array(ids.astype(TOKEN_DTYPE), word_offsets[segment_offsets]),
            ]
        )
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, along with each text's offset."""
        data, offsets = to_byte_buffer(texts)
        boundaries = np.sort(
            np.concatenate((offsets, self._splitter.word_ends(data))), kind="stable"
        )
        segments = to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._rows_of(segments.dictionary)
        ids, id_offsets = to_byte_buffer(
            self._known_ids.take(cache_indices).take(segments.indices)
        )
        return (
            ids.view(TOKEN_DTYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_DTYPE.itemsize,
        )


class Decoder:
    """Decodes token ids to text. If the spec has no decoder, tokens are joined with spaces, as in ``tokenizers``."""

    def __init__(self, spec: dict[str, Any]) -> None:
        byte_level = spec["decoder"] is not None
        id_to_bytes = {
            token_id: (
                token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
                if byte_level
                else token.encode()
            )
            for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        # The trailing null is a sentinel for all out-of-range ids.
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )
        self._separator = b"" if byte_level else b" "

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode concatenated token ids into texts, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        tokens = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        if tokens.null_count:
            unknown_indices = np.flatnonzero(
                tokens.is_null().to_numpy(zero_copy_only=False)
            )
            tokens = tokens.drop_null()
            offsets = offsets - np.searchsorted(unknown_indices, offsets)
        texts = join_by_offsets(tokens, offsets, self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None
) -> Callable[[], Encoder]:
    """Broadcast an encoder (about 1 MB) and return a function that tasks call to get the worker-local instance."""
    broadcast = spark.sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(Encoder(read_vocabulary(tokenizer_file)))}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, which also preserves the encoder's cache.
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = pickle.loads(worker_state["pickled"])
        return worker_state["encoder"]

    return get_encoder


def _make_batch_encoder(
    spark: SparkSession, tokenizer_file: str | None
) -> Callable[[Batches], Batches]:
    get_encoder = broadcast_encoder(spark, tokenizer_file)

    def encode_texts(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", MAX_BATCH_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": to_binary_array(*get_encoder().encode(batch["text"])),
                }
            )

    return encode_texts


def _decode_token_ids(token_ids: pa.Array, decoder: Decoder) -> pa.Array:
    data, offsets = to_byte_buffer(token_ids.fill_null(b""))
    return decoder.decode(data.view(TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize)


def encode(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return each document's ``doc_id`` and ``token_ids``, without truncation, padding or added special tokens."""
    texts = limit_arrow_batch_size(select_texts(docs).drop("text_hash"))
    return texts.mapInArrow(
        _make_batch_encoder(docs.sparkSession, tokenizer_file),
        "doc_id long, token_ids binary",
    )


def decode(encoded_df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into ``text``, preserving other columns. Null input decodes to an empty string."""
    decoder = Decoder(read_vocabulary(tokenizer_file))

    @arrow_udf("string")
    def decode_ids(token_ids: pa.Array) -> pa.Array:
        return _decode_token_ids(token_ids, decoder)

    return limit_arrow_batch_size(encoded_df).withColumn(
        "text", decode_ids("token_ids")
    )


def map_round_trip(
    docs: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Apply ``batch_fn`` to each record batch of ``decode(encode(docs))``.

    All three steps run in the same Python worker. This avoids a JVM round trip for the token ids and
    decoded texts, which are several times the size of the input.
    """
    encode_texts = _make_batch_encoder(docs.sparkSession, tokenizer_file)
    decoder = Decoder(read_vocabulary(tokenizer_file))

    def encode_and_decode(batches: Batches) -> Batches:
        for batch in encode_texts(batches):
            yield batch_fn(
                batch.append_column(
                    "text", _decode_token_ids(batch["token_ids"], decoder)
                )
            )

    return limit_arrow_batch_size(select_texts(docs).drop("text_hash")).mapInArrow(
        encode_and_decode, schema
    )
