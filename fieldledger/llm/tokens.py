"""Byte-pair tokens of whole texts."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How a text is split before byte pairs are merged, and the one special token of the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: White space of so many characters in a row is beyond what the faster encoder can split.
LONG_SPACE = 100_000


def token_bytes(ranks: str) -> dict[bytes, int]:
    """Ids of the tokens' bytes, from lines of a base64-encoded token and its id."""
    return {base64.b64decode(token): int(n) for token, n in (line.split() for line in ranks.splitlines())}


@lru_cache(maxsize=4)
def fast_encoding(ranks: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=token_bytes(ranks), special_tokens=SPECIAL)


@lru_cache(maxsize=4)
def patient_encoding(vocabulary: str, special: bool) -> Tokenizer:
    encoding = Tokenizer.from_str(vocabulary)
    encoding.encode_special_tokens = not special
    return encoding


class BytePairs:
    """Encodes texts with one vocabulary, stored as ranks (.tiktoken) and beside them as .json.

    Both files give the same ids. special: whether the special token's string
    in a text stands for that token; otherwise it is text like any other.
    """

    def __init__(self, path: str, special: bool):
        self.special = special
        with open(path, encoding="utf-8") as f:
            self.ranks = f.read()
        with open(re.sub(r"\.tiktoken$", ".json", path), encoding="utf-8") as f:
            self.vocabulary = f.read()

    def encode(self, text: str) -> np.ndarray:
        if len(text) >= LONG_SPACE and any(len(run[0]) >= LONG_SPACE for run in re.finditer(r"\s+", text)):
            ids = patient_encoding(self.vocabulary, self.special).encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype=np.uint32)
        encoding = fast_encoding(self.ranks)
        if self.special:
            return encoding.encode_to_numpy(text, allowed_special="all")
        return encoding.encode_to_numpy(text, disallowed_special=())
