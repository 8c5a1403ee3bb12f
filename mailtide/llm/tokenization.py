"""Encode text to token ids and decode it, using byte-level BPE compiled to an automaton."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from functools import lru_cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from mailtide.llm.batches import (
    lengths_to_offsets,
    list_array,
    struct_array,
    make_text_udf,
)
from mailtide.llm.bpe_automaton import TokenAutomaton
from mailtide.llm.cluster import ship_library
from mailtide.llm.word_splitting import WordSplitter

# Each distinct word is encoded once per chunk, so larger chunks reduce repeated work.
CHUNK_BYTES = 4 << 20
# The size of the compiled tables depends only on the vocabulary: about 35 MB for 50,000 merges,
# and one bit per pair of merges in the worst case.
MAX_MERGES = 131_072
ROUND_TRIP_SCHEMA = "token_ids array<int>, decoded string"
# Bytes that map to their own code point in a byte-level vocabulary. The remaining bytes map, in
# order, to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Tokenizer:
    """A byte-level BPE tokenizer built from the JSON format of the ``tokenizers`` library.

    Added tokens that appear in the text, such as ``<|endoftext|>``, are encoded as single tokens.
    No special tokens are inserted, and no truncation or padding is applied.
    """

    def __init__(self, description: Mapping[str, Any]) -> None:
        _check_supported(description)
        vocabulary = description["model"]["vocab"]
        added_tokens = {
            token["content"]: token["id"]
            for token in description.get("added_tokens", [])
        }
        non_printable_bytes = [
            byte for byte in range(256) if byte not in PRINTABLE_BYTES
        ]
        unicode_to_byte = {
            0x100 + i: byte for i, byte in enumerate(non_printable_bytes)
        }

        token_bytes = [b""] * (max([*vocabulary.values(), *added_tokens.values()]) + 1)
        for token, token_id in vocabulary.items():
            if token not in added_tokens:
                token_bytes[token_id] = token.translate(unicode_to_byte).encode(
                    "latin-1"
                )
        for token, token_id in added_tokens.items():
            token_bytes[token_id] = token.encode()
        if len({value for value in token_bytes if len(value) == 1}) < 256:
            raise ValueError("The vocabulary must have a token for every byte")
        pairs = (
            m.split(" ") if isinstance(m, str) else m
            for m in description["model"]["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]

        self.automaton = TokenAutomaton(token_bytes, merges)
        self._splitter = WordSplitter(list(added_tokens))
        self._added_words = pa.array(
            [token.encode() for token in added_tokens], pa.large_binary()
        )
        self._added_paths = pa.array(
            [[token_id] for token_id in added_tokens.values()], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        words, offsets = self._splitter.split(texts.fill_null(""))
        dict_array = words.dictionary_encode()
        encodings = pa.concat_arrays(
            [self._added_paths, self.automaton.encode(dict_array.dictionary)]
        )
        bpe_idx = np.arange(len(self._added_paths), len(encodings), dtype=np.int32)
        encoding_idx = pc.coalesce(
            pc.index_in(dict_array.dictionary, self._added_words), bpe_idx
        )
        ids_per_word = encodings.take(encoding_idx.take(dict_array.indices))
        return list_array(ids_per_word.values, ids_per_word.offsets.to_numpy()[offsets])

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each id list, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        unknown_idx = np.flatnonzero(
            (flat_ids < 0) | (flat_ids >= len(self.automaton.labels))
        )
        valid_ids = list_array(
            np.delete(flat_ids, unknown_idx),
            offsets - np.searchsorted(unknown_idx, offsets),
        )
        byte_strings = self.automaton.decode(valid_ids).to_pylist()
        return pa.array(
            [raw.decode(errors="replace") for raw in byte_strings], pa.string()
        )


def load_tokenizer(path: str) -> Tokenizer:
    """Load and compile a tokenizer from a local JSON file. Executors do not need the file."""
    return _compile_tokenizer(Path(path).read_text(encoding="utf-8"))


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``token_ids`` column encoding the full ``text``. Null or empty text gives an empty list."""
    tokenizer_bc = _broadcast_tokenizer(docs.sparkSession.sparkContext, tokenizer)
    encode_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: tokenizer_bc.value.encode(texts),
        "array<int>",
        CHUNK_BYTES,
    )
    return docs.withColumn("token_ids", encode_udf("text"))


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from each row's ``token_ids``.

    A null or empty list decodes to an empty string, and null and unknown ids are skipped. Invalid
    UTF-8, which can occur at the boundaries of a slice of ids, is replaced with U+FFFD.
    """
    ship_library(df.sparkSession)
    tokenizer_bc = _broadcast_tokenizer(df.sparkSession.sparkContext, tokenizer)

    def decode(token_ids: pa.Array) -> pa.Array:
        return tokenizer_bc.value.decode(token_ids)

    return df.withColumn("decoded", arrow_udf(decode, "string")("token_ids"))


def make_round_trip_udf(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[Column | str], Column]:
    """Create a UDF that maps a text to a struct of its ``token_ids`` and their ``decoded`` text."""
    tokenizer_bc = _broadcast_tokenizer(spark.sparkContext, tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = tokenizer_bc.value.encode(texts)
        return struct_array(
            token_ids=token_ids, decoded=tokenizer_bc.value.decode(token_ids)
        )

    return make_text_udf(spark, encode_and_decode, ROUND_TRIP_SCHEMA, CHUNK_BYTES)


@lru_cache(maxsize=2)
def _compile_tokenizer(description: str) -> Tokenizer:
    return Tokenizer(json.loads(description))


@lru_cache(maxsize=2)
def _broadcast_tokenizer(
    context: SparkContext, tokenizer: Tokenizer
) -> Broadcast[Tokenizer]:
    return context.broadcast(tokenizer)


def _check_supported(description: Mapping[str, Any]) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    is_supported = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not description.get("normalizer")
        and not any(map(model.get, unsupported_options))
        and not any(
            any(map(token.get, unsupported_flags))
            for token in description.get("added_tokens", [])
        )
    )
    if not is_supported:
        raise ValueError("Only plain byte-level BPE without a normaliser is supported")
    if len(model["merges"]) > MAX_MERGES:
        raise ValueError(f"At most {MAX_MERGES} merges are supported")
