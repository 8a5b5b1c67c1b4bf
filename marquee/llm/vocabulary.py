"""The vocabulary of a byte-level BPE tokenizer, read from a rank file."""

from __future__ import annotations

import base64
import os
from pathlib import Path
from typing import NamedTuple

import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# The default vocabulary's split pattern: contractions, letters, digits, other characters, whitespace.
DEFAULT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary(NamedTuple):
    """A BPE vocabulary. Ranks are both token ids and merge priorities. Each ``pattern`` match is encoded separately."""

    ranks: dict[bytes, int]
    pattern: str = DEFAULT_PATTERN

    def encoder(self) -> tiktoken.Encoding:
        """Build an encoder without special tokens, for counting the tokens of individual texts inside a task."""
        return tiktoken.Encoding(
            "own", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def load_vocabulary(
    path: str | Path | None = None, pattern: str = DEFAULT_PATTERN
) -> Vocabulary:
    """Load a file with one Base64 token and its rank per line, by default from the ``TOKENIZER_DIR`` directory.

    Only the driver reads the file; the ranks are serialised to executors with their tasks.
    """
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"give the path of a rank file, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        path = Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANK_FILE)
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not byte-level: some single byte has no rank")
    return Vocabulary(ranks, pattern)
