"""Token counts of the sections of documents, from one encoding of each whole text.

Encoding sections alone would count other tokens than the model sees. Here a
document is encoded once, every token is mapped to the characters it covers,
and the spans are joined with the section intervals. A token that crosses a
boundary belongs to the section that holds most of its characters, and to the
earlier one if they hold equally many, so the counts add up to the document's.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from logtables.llm.texts import map_texts
from logtables.llm.tokens import Tokens, vocabulary

SCHEMA = "n_tokens long, n_sections long, sections array<struct<start:long,end:long,tokens:long>>"


def section_starts(text: str, separator: str) -> np.ndarray:
    """Sections end after each separator; the last one ends with the text."""
    starts, at = [0], text.find(separator)
    while at >= 0 and at + len(separator) < len(text):
        starts.append(at + len(separator))
        at = text.find(separator, starts[-1])
    return np.array(starts, np.int64)


def character_spans(text: str, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last character (inclusive) that each token has bytes of."""
    ends = np.cumsum(lengths)
    first, last = ends - lengths, ends - 1
    if text.isascii():
        return first, last
    codes = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    characters = np.cumsum((codes & 0xC0) != 0x80) - 1
    return characters[first], characters[last]


def tokens_by_section(first: np.ndarray, last: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """How many tokens each section gets."""
    low = np.searchsorted(starts, first, "right") - 1
    high = np.searchsorted(starts, last, "right") - 1
    ends = np.append(starts[1:], length)
    for i in np.flatnonzero(low != high):
        inside = np.arange(low[i], high[i] + 1)
        held = np.minimum(ends[inside], last[i] + 1) - np.maximum(starts[inside], first[i])
        low[i] = inside[np.argmax(held)]
    return np.bincount(low, minlength=len(starts))


def count_tokens(
    docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", separator: str = "\n"
) -> DataFrame:
    """Tokens of each whole text and of its sections (by default its lines).

    Sections are character ranges [start, end) that cover the text; a
    separator belongs to the section that it ends. A null or empty text has
    no tokens and no sections.
    """
    ranks = vocabulary(vocabulary_path)

    def start():
        tokens = Tokens(ranks)

        def count(text):
            if not text:
                return 0, 0, []
            ids = tokens.ids(text)
            first, last = character_spans(text, tokens.lengths[ids])
            starts = section_starts(text, separator)
            counts = tokens_by_section(first, last, starts, len(text))
            ends = np.append(starts[1:], len(text))
            rows = zip(starts.tolist(), ends.tolist(), counts.tolist())
            return len(ids), len(starts), [{"start": a, "end": b, "tokens": n} for a, b, n in rows]

        return lambda texts: list(zip(*map(count, texts)))

    return map_texts(docs, id_col, text_col, SCHEMA, start)
