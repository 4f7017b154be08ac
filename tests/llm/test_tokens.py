import hashlib
import random

import pytest
import tiktoken
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from potsync.llm import byte_bpe, queries, word_cache
from potsync.llm.splitting import SPLIT_PATTERN, piece_pattern
from potsync.llm.tables import resolve_vocabulary_path
from potsync.llm.token_counts import count_tokens
from potsync.llm.tokenizing import with_token_buffers
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_docs,
    generate_text,
)


@pytest.fixture(scope="module")
def texts():
    """Edge-case texts, very long texts and fuzzed inputs for the pre-tokenization rules."""
    rng = random.Random(0)
    fragments = [
        *"   \n\n\t.,'!<|>as1Zé 　中́",
        "'ll",
        "the",
        "<|endoftext|>",
        "ΟΣ",
        "aaa",
    ]
    fuzzed = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    # Letters and digits defined only in the latest Unicode versions.
    new_unicode = [
        f"the{char}'s 1{char}'ll {char}!'d"
        for char in "\u088f\u0c5c\U00011de0\U000323b0"
    ]
    return [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        "=" * 20_000,
        *fuzzed,
        *new_unicode,
    ]


def build_tiktoken_encoding(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens) if token}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_with_reference_tokenizer(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("neighbour", ["a", "1", "!"])
def test_pre_tokenization_matches_reference_for_every_character(neighbour):
    text = neighbour.join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    pieces = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str(
        text
    )
    assert piece_pattern().findall(text) == [piece for piece, _ in pieces]


def test_token_counts_match_reference_tokenizer(spark, byte_bpe_json, texts):
    result = count_tokens(make_docs(spark, texts), byte_bpe_json)
    assert collect_column_by_id(result, "n_tokens") == list(
        map(len, encode_with_reference_tokenizer(byte_bpe_json, texts))
    )


def test_token_counts_query_matches_reference(
    spark, byte_bpe_json, sample_dir, sample_texts
):
    counts = map(
        len, encode_with_reference_tokenizer(byte_bpe_json, sample_texts.values())
    )
    expected = {
        (doc_id, len(text.encode()), count, count > 1024)
        for (doc_id, text), count in zip(sample_texts.items(), counts)
    }
    assert (
        set(map(tuple, queries.token_counts(spark, sample_dir).collect())) == expected
    )


def test_count_tokens_rejects_unsupported_tokenizer(spark, word_bpe_json):
    with pytest.raises(ValueError, match="no plain byte-level BPE"):
        count_tokens(make_docs(spark, []), word_bpe_json)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_bpe_encoding_matches_tiktoken_and_round_trips(spark, texts, name):
    vocabulary = byte_bpe.Vocabulary.load(resolve_vocabulary_path(name))
    reference = build_tiktoken_encoding(vocabulary)
    result = byte_bpe.decode(
        byte_bpe.encode(make_docs(spark, texts), vocabulary), vocabulary
    )
    rows = result.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_bpe_round_trip_query_matches_tiktoken(spark, sample_dir, sample_texts):
    reference = build_tiktoken_encoding(
        byte_bpe.Vocabulary.load(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))
    )
    expected = set()
    for doc_id, text in sample_texts.items():
        ids = reference.encode_ordinary(text)
        digests = (
            hashlib.sha256(t.encode()).hexdigest()
            for t in (" ".join(map(str, ids)), text)
        )
        expected.add((doc_id, len(ids), *digests))
    assert (
        set(map(tuple, queries.bpe_round_trip(spark, sample_dir).collect())) == expected
    )


BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def test_unknown_and_null_ids_decode_to_null(spark):
    vocabulary = byte_bpe.Vocabulary.from_ranks(BYTE_RANKS | {b"ab": 257})
    ids = [[257, 99], None, [], [97, None], [256], [], [-1], [258], [255]]
    df = spark.createDataFrame(
        enumerate(ids), "doc_id long, token_ids array<int>"
    ).coalesce(1)
    decoded = collect_column_by_id(byte_bpe.decode(df, vocabulary), "decoded")
    assert decoded == [b"abc", None, b"", None, None, b"", None, None, b"\xff"]


def test_vocabulary_rejects_tokens_unreachable_by_merges():
    with pytest.raises(ValueError, match="no merges"):
        byte_bpe.Vocabulary.from_ranks(BYTE_RANKS | {b"abc": 256})


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_buffers_match_reference_tokenizer(spark, texts, name):
    path = resolve_vocabulary_path(name)
    buffers = collect_column_by_id(
        with_token_buffers(make_docs(spark, texts), path, end_id=2), "token_ids"
    )
    for buffer, ids in zip(
        buffers, encode_with_reference_tokenizer(path, texts), strict=True
    ):
        assert memoryview(buffer).cast("I").tolist() == [*ids, 2]


def test_rejects_tokenizer_whose_tokens_cross_word_boundaries(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "so,": 1}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "whole_words.json"))
    with pytest.raises(ValueError, match="independently"):
        with_token_buffers(make_docs(spark, []), str(tmp_path / "whole_words.json"))


def test_each_word_is_tokenized_once_until_cache_is_full(monkeypatch):
    misses = []
    cache = word_cache.WordCache(lambda words: misses.extend(words) or map(len, words))
    assert cache([b"a bb bb.", b"", b"a bb"]).totals().tolist() == [8, 0, 4]
    assert cache([b"a c"]).totals().tolist() == [3] and misses == [
        "a",
        " bb",
        ".",
        " c",
    ]
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 0)
    assert cache([b"a"]).totals().tolist() == [1] and misses[4:] == ["a"]
