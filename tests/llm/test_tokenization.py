import hashlib
import json
import os
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from mailtide.llm import jobs
from mailtide.llm.bpe_automaton import TokenAutomaton
from mailtide.llm.tokenization import Tokenizer, decode_tokens, encode_texts
from tests.llm.support import make_documents, generate_prose
from tests.support import collect_records, collect_sorted_tuples

FRAGMENTS = [
    *" \n\t \x1c\x85\x00'stredlvm1٣!.=é漢😀",
    "'ll",
    "<|endoftext|>",
    "<|",
    "the",
]


@pytest.fixture(scope="module")
def tokenizer():
    return jobs.load_default_tokenizer()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    return tokenizers.Tokenizer.from_file(path)


def encode_with_library(hf_tokenizer, text):
    return hf_tokenizer.encode(text or "", add_special_tokens=False).ids


def apply_reference_bpe_merges(word, merges):
    tokens = [byte - ord("a") for byte in word]
    for left, right, merged in merges:
        i = 0
        while i < len(tokens) - 1:
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(10))
def test_automaton_accepts_only_canonical_bpe_sequences(seed):
    rng = random.Random(seed)
    vocab = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(range(len(vocab)), k=2)
        if (
            len(merged_token := vocab[left] + vocab[right]) < 7
            and merged_token not in vocab
        ):
            merges.append((left, right, len(vocab)))
            vocab.append(merged_token)
    automaton = TokenAutomaton(vocab, merges)
    words = [
        bytes(word) for size in range(1, 9) for word in product(b"ab", repeat=size)
    ]
    words += [bytes(rng.choices(b"aab", k=size)) for size in (128, 129, 700)]
    encoded = automaton.encode(pa.array(words))
    assert encoded.to_pylist() == [
        apply_reference_bpe_merges(word, merges) for word in words
    ]
    assert automaton.decode(encoded).to_pylist() == words
    for token_pair in product(set(encoded.flatten().to_pylist()), repeat=2):
        decoded = b"".join(vocab[token_id] for token_id in token_pair)
        assert automaton.accepts(token_pair) == (
            apply_reference_bpe_merges(decoded, merges) == list(token_pair)
        )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_batch_encoding_matches_reference_tokenizer(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [encode_with_library(library, text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == texts


def test_encodes_every_vocabulary_token_in_context(tokenizer, library):
    ids = np.random.default_rng(0).permutation(library.get_vocab_size())
    texts = [
        library.decode(chunk.tolist(), False) for chunk in np.array_split(ids, 5000)
    ]
    expected = [encode_with_library(library, text) for text in texts]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_handles_edge_cases_and_column_name_collisions(spark, tokenizer, library):
    rows = [
        (1, None),
        (2, ""),
        (None, "a" * 50_001),
        (3, generate_prose(0, 100_000)),
        *[(4, "It's")] * 2,
    ]
    docs = make_documents(spark, rows).withColumns(
        {"token_ids": lit("x"), "decoded": lit(1)}
    )
    result = collect_records(decode_tokens(encode_texts(docs, tokenizer), tokenizer))
    assert len(result) == len(rows)
    for row in result:
        assert row["token_ids"] == encode_with_library(library, row["text"])
        assert row["decoded"] == (row["text"] or "")
    assert (
        collect_records(
            decode_tokens(encode_texts(docs.limit(0), tokenizer), tokenizer)
        )
        == []
    )


def test_decode_handles_invalid_token_ids(spark, tokenizer, library):
    partial_emoji_ids = encode_with_library(library, "😀")[:1]
    rows = [(0, None), (1, [None, -1, 64, 10**6]), (2, partial_emoji_ids)]
    tokens_df = spark.createDataFrame(rows, "id int, token_ids array<int>")
    decoded = collect_sorted_tuples(
        decode_tokens(tokens_df, tokenizer).select("id", "decoded")
    )
    assert decoded == [(0, ""), (1, "a"), (2, library.decode(partial_emoji_ids))]


def test_rejects_unsupported_tokenizer_config(library):
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer({**json.loads(library.to_str()), "normalizer": {"type": "Lowercase"}})


def test_job_matches_reference_tokenizer(spark, sample_tables, library):
    expected = []
    for row in collect_records(jobs.read_table(spark, sample_tables, "documents")):
        ids = encode_with_library(library, row["text"])
        outputs = np.array(ids, "<u4").tobytes(), library.decode(ids, False).encode()
        digests = [hashlib.sha256(output).hexdigest() for output in outputs]
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_tuples(jobs.token_digests(spark, sample_tables)) == sorted(
        expected
    )
