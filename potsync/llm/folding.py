"""Normalize text to a canonical form (skeleton) so that obfuscated spellings of a word match."""

import unicodedata

# Cyrillic, Greek and phonetic homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВβΒьЬ",
    "c": "сСϲϹς",
    "d": "ԁԀ",
    "e": "еЕεΕєЄ",
    "g": "ɡԌ",
    "h": "һҺнНΗ",
    "i": "іІιΙıİɩӏӀ",
    "j": "јЈϳ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝпП",
    "o": "оОοΟσΣ",
    "p": "рРρΡ",
    "q": "ԛԚ",
    "r": "гГ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υμ",
    "v": "νѵѴ",
    "w": "ԝԜω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Leetspeak substitutions. Because 1 can mean either i or l, both letters are normalized to i.
DIGIT_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
SYMBOL_SUBSTITUTIONS = {"@": "a", "$": "s"}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEETSPEAK_TABLE = str.maketrans(DIGIT_SUBSTITUTIONS | SYMBOL_SUBSTITUTIONS)
_TRAILING_SYMBOLS = "".join(SYMBOL_SUBSTITUTIONS)


class _LazySkeletonTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(character)
        if category in ("Cf", "Mn", "Me"):
            skeleton = ""
        elif category[0] in "LNM" or character in SYMBOL_SUBSTITUTIONS:
            skeleton = _HOMOGLYPH_TO_LATIN.get(character, character.lower()).replace(
                "l", "i"
            )
        else:
            skeleton = " "
        self[code_point] = skeleton
        return skeleton


_SKELETON_TABLE = _LazySkeletonTable()


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, mapping homoglyphs and leetspeak to Latin letters.

    Invisible characters and uncomposed accents are removed. Numbers are preserved, and trailing
    symbols are treated as punctuation.
    """
    words = unicodedata.normalize("NFKC", text).translate(_SKELETON_TABLE).split()
    return list(
        filter(
            None,
            [word if word.isalpha() else _decode_leetspeak(word) for word in words],
        )
    )


def _decode_leetspeak(word: str) -> str:
    word = word.rstrip(_TRAILING_SYMBOLS)
    return word.translate(_LEETSPEAK_TABLE) if any(map(str.isalpha, word)) else word
