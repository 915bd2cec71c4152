"""Token ids of a public byte-level BPE vocabulary, many texts at a time."""

from __future__ import annotations

import json

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The printable letter that a vocabulary file writes for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a tokenizer file in JSON, special tokens left out."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content.get("added_tokens", [])}
    letters = _byte_letters()
    return {bytes(map(letters.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}


class Tokens:
    """Encodes whole texts; strings of special tokens are ordinary text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)

    def ids(self, text: str | None) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text or ""), np.uint32)
