"""Counts byte-level BPE tokens without materializing them."""

import json
import re
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from pathlib import Path

from pyspark.sql import DataFrame

from potsync.llm.frames import TextBlocks, with_text_columns
from potsync.llm.ragged import row_lengths
from potsync.llm.splitting import piece_pattern
from potsync.llm.word_cache import WordCache

# Symbol ids are used only for counting: bytes, then a boundary sentinel, then merges in rank order.
_BORDER = 256
# Vocabulary files encode these bytes as themselves and map the rest to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

Merges = list[dict[int, int]]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, matching the ``tokenizers`` library's byte-level BPE counts.

    No BOS or EOS token is added, and a special token appearing literally in a text counts as one.
    Null and empty texts have a count of 0. The tokenizer file is read on the driver and broadcast.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(load_merges(tokenizer_file))
    pattern = piece_pattern()

    def count_block_tokens(blocks: TextBlocks):
        merges, special_tokens = tokenizer_bc.value
        count_word_tokens = _make_word_token_counter(merges, special_tokens, pattern)
        cache = WordCache(lambda words: map(count_word_tokens, words), special_tokens)
        return ([row_lengths(texts), cache(texts).totals()] for texts in blocks)

    return with_text_columns(
        docs, "n_bytes long, n_tokens long", count_block_tokens, block_bytes=2 << 20
    )


def load_merges(tokenizer_file: str) -> tuple[Merges, list[str]]:
    """Load the merge table (``merges[left][right]`` is the merged symbol) and the special tokens."""
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    has_unsupported_options = (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or model.get("ignore_merges")
    )
    if model["type"] != "BPE" or not uses_byte_level_regex or has_unsupported_options:
        raise ValueError(f"{tokenizer_file} is no plain byte-level BPE tokenizer")
    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    symbol_ids = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    symbol_ids |= {
        chr(codepoint): byte for codepoint, byte in enumerate(non_printable, 0x100)
    }
    merges: Merges = [{} for _ in range(_BORDER + 1 + len(model["merges"]))]
    for symbol_id, merge in enumerate(model["merges"], _BORDER + 1):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left + right in symbol_ids:
            raise ValueError(
                f"{tokenizer_file} forms {left + right!r} by more than one merge"
            )
        merges[symbol_ids[left]][symbol_ids[right]] = symbol_ids[left + right] = (
            symbol_id
        )
    return merges, [token["content"] for token in config["added_tokens"]]


def count_piece(piece: bytes, merges: Merges) -> int:
    """Count a piece's tokens, as its byte length minus the merges applied, in O(n log n) time.

    Each heap entry packs an adjacent pair's merge rank and position into one integer. Symbols form
    a linked list, and stale entries, whose pair no longer exists, are skipped when popped.
    """
    symbols = [_BORDER, *piece, _BORDER]
    heap = [
        merged << 32 | pos
        for pos in range(1, len(piece))
        if (merged := merges[symbols[pos]].get(symbols[pos + 1]))
    ]
    heapify(heap)
    count = len(piece)
    prev_pos = list(range(-1, count + 1))
    next_pos = list(range(1, count + 3))
    while heap:
        entry = heappop(heap)
        merged, pos = entry >> 32, entry & 0xFFFFFFFF
        right_pos = next_pos[pos]
        if merges[symbols[pos]].get(symbols[right_pos]) != merged:
            continue
        count -= 1
        symbols[pos], symbols[right_pos] = merged, _BORDER
        before, after = prev_pos[pos], next_pos[right_pos]
        next_pos[pos], prev_pos[after] = after, pos
        if candidate := merges[symbols[before]].get(merged):
            heappush(heap, candidate << 32 | before)
        if candidate := merges[merged].get(symbols[after]):
            heappush(heap, candidate << 32 | pos)
    return count


def _make_word_token_counter(
    merges: Merges, special_tokens: list[str], pattern: re.Pattern
) -> Callable[[str], int]:
    longest_first = sorted(special_tokens, key=len, reverse=True)
    special_pattern = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
    has_alpha_special_token = any(
        re.fullmatch(" ?[A-Za-z]*", token) for token in special_tokens
    )

    def count_word_tokens(word: str) -> int:
        if (
            word.isascii()
            and word[0] == " "
            and word[1:].isalpha()
            and not has_alpha_special_token
        ):
            return count_piece(word.encode(), merges)
        parts = special_pattern.split(word)
        pieces = (piece for part in parts for piece in pattern.findall(part))
        return (
            len(parts)
            - 1
            + sum(count_piece(piece.encode(), merges) for piece in pieces)
        )

    return count_word_tokens
