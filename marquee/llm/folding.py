"""Normalise obfuscated spellings of a word, such as ``1d10t`` or ``ídіοt``, to a canonical form."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

# Map homoglyphs to the Latin letters they resemble. "1" can mean either "i" or "l", so those two fold together.
_CYRILLIC = str.maketrans("авекмнорстухіјѕԁ", "abekmhopctyxijsd")
_GREEK = str.maketrans("αβεηικνορτυχ", "abenikvoptux")
_LATIN = str.maketrans("đılłø", "diiio")
_DIGITS = str.maketrans("01345789", "oieastbg")
_HOMOGLYPHS = _CYRILLIC | _GREEK | _LATIN | _DIGITS
_SYMBOL_TO_LETTER = str.maketrans("@$!|", "asii")
_SYMBOL_PATTERN = re.compile(r"[@$!|]+")
_COMBINING_ACCENTS = range(0x300, 0x370)


class _LazyTranslationTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __init__(self, translate: Callable[[str], str]) -> None:
        self._translate = translate

    def __missing__(self, code_point: int) -> str:
        return self.setdefault(code_point, self._translate(chr(code_point)))


def _fold_character(character: str) -> str:
    normalised = unicodedata.normalize(
        "NFKC", unicodedata.normalize("NFKC", character).casefold()
    )
    visible = (
        char
        for char in normalised
        if ord(char) not in _COMBINING_ACCENTS and unicodedata.category(char) != "Cf"
    )
    return "".join(
        char if unicodedata.category(char)[0] in "LMN" else " " for char in visible
    ).translate(_HOMOGLYPHS)


def _strip_character_accents(character: str) -> str:
    base, *marks = unicodedata.normalize("NFD", character)
    return (
        base.translate(_HOMOGLYPHS)
        if all(ord(mark) in _COMBINING_ACCENTS for mark in marks)
        else character
    )


_FOLDED = _LazyTranslationTable(_fold_character)
_UNACCENTED = _LazyTranslationTable(_strip_character_accents)


def fold(text: str) -> str:
    """Fold case and homoglyphs, remove invisible characters, and delimit each word with single spaces on both sides."""
    substituted = _SYMBOL_PATTERN.sub(
        _replace_symbols, unicodedata.normalize("NFC", text)
    )
    return " ".join(["", *substituted.translate(_FOLDED).split(), ""])


def strip_accents(folded: str) -> str:
    """Strip accents from folded text, preserving character positions.

    This is separate from :func:`fold` because an accent may either obfuscate a word or distinguish two words.
    """
    return folded.translate(_UNACCENTED)


def _replace_symbols(match: re.Match) -> str:
    """Replace a run of symbols with letters, or with a space if it is punctuation.

    One or two symbols count as letters inside a word, or at a word boundary if they are all ``@`` or ``$``.
    """
    symbols, (start, end), text = match[0], match.span(), match.string
    alnum_neighbours = text[start - 1 : start].isalnum() + text[end : end + 1].isalnum()
    are_letters = len(symbols) <= 2 and alnum_neighbours >= (
        2 if symbols.strip("@$") else 1
    )
    return symbols.translate(_SYMBOL_TO_LETTER) if are_letters else " "
