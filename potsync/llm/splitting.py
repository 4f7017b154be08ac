"""Pre-tokenization for byte-level BPE: splits text into the pieces within which merges apply.

What counts as a letter or a digit depends on a regex engine's Unicode version, and engines disagree
on thousands of characters. Character classes are therefore taken from the ``tokenizers`` library
and expanded into explicit ranges, so all executors match its splits regardless of Python version.
"""

import re
import sys
from functools import cache

import numpy as np
from tokenizers import Regex, normalizers

from potsync.llm.ragged import is_run_start, is_run_end

# Matches contractions, letters, digits, other characters and whitespace, in that order.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHARACTER_CLASS = re.compile(r"\[.*?\]|\\p\{\w+\}|\\[sS]")
_SURROGATES = range(0xD800, 0xE000)


@cache
def piece_pattern() -> re.Pattern:
    """Compile ``SPLIT_PATTERN`` for the ``re`` module. Build it once and pass it to the tasks."""
    codepoints = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    alphabet = codepoints.tobytes().decode("utf-32-le")
    classes = set(_CHARACTER_CLASS.findall(SPLIT_PATTERN))
    expanded = {name: _expand_character_class(name, alphabet) for name in classes}
    return re.compile(
        _CHARACTER_CLASS.sub(lambda match: expanded[match[0]], SPLIT_PATTERN)
    )


def _expand_character_class(character_class: str, alphabet: str) -> str:
    """Expand a character class into code point ranges, negating its complement if that is smaller."""
    complement = _remove_matches(f"{character_class}+", alphabet)
    if 2 * len(complement) < len(alphabet):
        return f"[^{_format_codepoint_ranges(complement)}]"
    return f"[{_format_codepoint_ranges(_remove_matches(f'[^{character_class}]+', alphabet))}]"


def _remove_matches(pattern: str, text: str) -> str:
    return normalizers.Replace(Regex(pattern), "").normalize_str(text)


def _format_codepoint_ranges(sorted_chars: str) -> str:
    codepoints = np.frombuffer(sorted_chars.encode("utf-32-le"), "<u4")
    is_start = is_run_start(codepoints - np.arange(len(codepoints)))
    ranges = zip(codepoints[is_start], codepoints[is_run_end(is_start)])
    return "".join(rf"\U{first:08x}-\U{last:08x}" for first, last in ranges)
