"""Byte-pair token ids of whole texts."""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property

import numpy as np
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The split pattern goes back over white space character by character, for which very long runs leave it no room.
_long_space = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def default_vocabulary() -> str:
    """A rank file of 50,256 tokens in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Tokenizer:
    """Token ids as 16-bit numbers, for a rank file of up to 65,535 tokens; `end` is the first free id."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, "rb") as f:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in f)}
        self.end = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._ranks = ranks

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        """The same vocabulary for single pieces; hardly any text needs it."""
        return tiktoken.Encoding("unsplit", pat_str="(?s:.+)", mergeable_ranks=self._ranks, special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        text, ids, at = text or "", [], 0
        for run in _long_space.finditer(text):
            # The last space before a word belongs to the word; all others are one piece.
            end = run.end() - (run.end() < len(text))
            ids += self._encoding.encode_ordinary(text[at:run.start()]) + self._unsplit.encode_ordinary(text[run.start():end])
            at = end
        return np.array(ids + self._encoding.encode_ordinary(text[at:]), "<u2")


_loaded: dict[str, Tokenizer] = {}


def tokenizer(vocabulary: str) -> Tokenizer:
    """One tokenizer for each rank file and process."""
    if vocabulary not in _loaded:
        _loaded[vocabulary] = Tokenizer(vocabulary)
    return _loaded[vocabulary]
