"""Builds token buffers using a ``tokenizers`` file, tokenizing each distinct word once per task."""

from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from potsync.llm.frames import TextBlocks, with_text_columns
from potsync.llm.ragged import to_binaries
from potsync.llm.word_cache import WordCache

_LATIN_LETTERS = [letter for letter in map(chr, range(256)) if letter.isalpha()]
_PROBE_TEXT = "It's  so, isn't it?\n\nYes:\t1,024 (Größe) e-mail... 'été'! x_y \n a.b"


def with_token_buffers(
    docs: DataFrame, tokenizer_file: str, end_id: int | None = None
) -> DataFrame:
    """Add ``token_ids``: the tokenizer's ids followed by ``end_id``, as little-endian 32-bit integers.

    The tokenizer adds no special tokens, but recognises those appearing literally in a text. Null
    and empty texts get only ``end_id``. Tokenizers whose tokens span word boundaries are rejected.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = _load_tokenizer(tokenizer_json)
    probe_buffer, _ = _build_word_cache(tokenizer)([_PROBE_TEXT.encode()]).joined()
    if (
        probe_buffer.view(np.uint32).tolist()
        != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    ):
        raise ValueError(
            f"{tokenizer_file} does not tokenize words independently of each other"
        )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_blocks(blocks: TextBlocks):
        cache = _build_word_cache(_load_tokenizer(tokenizer_bc.value))
        for texts in blocks:
            data, offsets = cache(texts).joined()
            ids, offsets = data.view(np.uint32), offsets // 4
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + range(len(offsets))
            yield [to_binaries(ids.astype("<u4", copy=False), 4 * offsets)]

    return with_text_columns(
        docs, "token_ids binary", tokenize_blocks, block_bytes=4 << 20
    )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _build_word_cache(tokenizer: Tokenizer) -> WordCache:
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    encode_word = _build_word_encoder(tokenizer, special_tokens)
    return WordCache(lambda words: map(encode_word, words), special_tokens)


def _build_word_encoder(
    tokenizer: Tokenizer, special_tokens: list[str]
) -> Callable[[str], bytes]:
    """Return a function that encodes a word as a buffer of token ids.

    Normalization dominates the library's run time, so plain words use a lookup table instead.
    """
    char_map = (
        {}
        if any(token.strip().isalpha() for token in special_tokens)
        else _build_normalization_table(tokenizer)
    )
    letters = "".join(map(chr, char_map)).replace(" ", "")
    model = tokenizer.model

    def encode_word(word: str) -> bytes:
        if len(word) > 1 and word.rstrip(letters) == " ":
            ids = [token.id for token in model.tokenize(word.translate(char_map))]
        else:
            ids = tokenizer.encode(word, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    return encode_word


def _build_normalization_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the leading space, and each Latin letter that does not split a word, to its model input."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    baseline = pre_tokenize(" aa")
    if len(baseline) != 1 or not baseline[0].endswith("aa"):
        return {}
    char_map = {ord(" "): baseline[0][:-2]}
    for letter in _LATIN_LETTERS:
        pieces = pre_tokenize(f" a{letter}a")
        if (
            len(pieces) == 1
            and pieces[0].startswith(baseline[0][:-1])
            and pieces[0].endswith("a")
        ):
            char_map[ord(letter)] = pieces[0][len(baseline[0]) - 1 : -1]
    return char_map
