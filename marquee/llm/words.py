"""Word tokenization and shingling for a block of texts, using flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from marquee.llm.batches import lengths_to_offsets

SHINGLE_WORDS = 5

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. Text ``i`` is the ``distinct`` words at ``indexes[offsets[i]:offsets[i + 1]]``."""

    distinct: pa.Array
    indexes: np.ndarray
    offsets: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the source text for each word occurrence."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def respelled(self, replacements: pa.Array) -> TokenizedTexts:
        """Return these texts with each distinct word replaced, dropping words whose replacement is empty."""
        is_nonempty = (pc.binary_length(replacements).to_numpy() > 0)[self.indexes]
        return TokenizedTexts(
            replacements,
            self.indexes[is_nonempty],
            lengths_to_offsets(is_nonempty)[self.offsets],
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text into non-empty words on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), tokens.offsets.to_numpy()
    ).respelled(encoded.dictionary)


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and strip everything except letters, marks and digits."""
    lowered = pc.utf8_lower(words)
    non_alnum = pc.invert(pc.utf8_is_alnum(lowered))
    return pc.replace_with_mask(
        lowered,
        non_alnum,
        pc.replace_substring_regex(lowered.filter(non_alnum), r"[^\pL\pM\pN]+", ""),
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    as_bytes = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(texts))


def shingle_hashes(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ``width``-word shingle, in order, and the offsets of each text's hashes.

    A text shorter than ``width`` yields a single shingle, and a text with no words yields none.
    """
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that its shingles do not cross into the next text.
    padded = np.zeros(len(words.indexes) + width * len(lengths), np.uint64)
    padded[np.arange(len(words.indexes)) + width * words.text_numbers()] = hash_texts(
        words.distinct
    )[words.indexes]
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        hashes += padded[position : position + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    offsets = lengths_to_offsets(counts)
    text_starts = words.offsets[:-1] + width * np.arange(len(lengths))
    return (
        hashes[
            np.arange(offsets[-1]) + np.repeat(text_starts - offsets[:-1], counts)
        ].view(np.int64),
        offsets,
    )
