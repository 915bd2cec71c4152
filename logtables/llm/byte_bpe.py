"""Byte-level BPE: encode texts to token ids and decode them again.

Text is cut into pieces without a regular expression. Every code point is
mapped to a class, and a small automaton says where a piece begins. Its
transitions are functions from state to state, and composing them is
associative, so numpy composes them for many blocks of the text at once.
The merges of each distinct piece are found once and kept.
"""

from __future__ import annotations

import base64
import heapq
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtables.llm.texts import map_texts

# Classes of a code point.
LETTER, NUMBER, OTHER, SPACE = range(4)
# States: what the last character belongs to. BLANK is a space that the next
# piece takes in; TWO_LEFT and ONE_LEFT are inside a contraction such as 're.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACES, BLANK, TWO_LEFT, ONE_LEFT, ENDED = range(8)
# Symbols beyond the classes: an apostrophe that can begin a contraction of
# two or three characters, and the last of the white space before a word.
SHORT, LONG, LAST_BLANK, LAST_SPACE = range(4, 8)
BEGINS = 8  # added to a state: a piece begins at this character
BLOCK = 256
MOST_PIECES = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of base64 and number."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def class_runs() -> tuple[np.ndarray, np.ndarray]:
    """Run lengths and classes that cover all code points in order."""
    points = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    table = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, points):
            first, last = ord(points[found.start()]), ord(points[found.end() - 1])
            table[first:last + 1] = kind
    table[0xD800:0xE000] = OTHER
    starts = np.flatnonzero(np.diff(table, prepend=255))
    return np.diff(starts, append=len(table)), table[starts]


def transitions() -> np.ndarray:
    """The state after each symbol, for each state before it; 8-15 begin a piece.

    The upper eight symbols are the same ones at the first character of a text.
    """
    table = np.empty((16, 8), np.uint8)
    joins = {
        LETTER: (IN_LETTERS, (IN_LETTERS, BLANK)), NUMBER: (IN_NUMBERS, (IN_NUMBERS, BLANK)),
        OTHER: (IN_OTHERS, (IN_OTHERS, BLANK)), SPACE: (IN_SPACES, (IN_SPACES,)),
        SHORT: (IN_OTHERS, (IN_OTHERS, BLANK)), LONG: (IN_OTHERS, (IN_OTHERS, BLANK)),
        LAST_BLANK: (BLANK, ()), LAST_SPACE: (IN_SPACES, ()),
    }
    begun = {SHORT: ONE_LEFT, LONG: TWO_LEFT}
    for symbol, (inside, joined) in joins.items():
        fresh = begun.get(symbol, inside) + BEGINS
        table[symbol] = [inside if state in joined else fresh for state in range(8)]
        table[symbol, TWO_LEFT], table[symbol, ONE_LEFT] = ONE_LEFT, ENDED
        table[symbol + 8] = fresh
    return table


def symbols(codes: np.ndarray, kinds: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The automaton's symbol for each character of texts that lie end to end."""
    out = kinds.copy()
    after = np.full((2, len(codes)), 0, codes.dtype)
    after[0, :-1], after[1, :-2] = codes[1:], codes[2:]
    ends = np.zeros(len(codes), bool)
    ends[firsts[1:] - 1] = ends[-1] = True
    space = kinds == SPACE
    word_next = np.zeros(len(codes), bool)
    word_next[:-1] = ~space[1:]
    last = space & word_next & ~ends
    out[last] = np.where(codes[last] == 32, LAST_BLANK, LAST_SPACE)
    at = np.flatnonzero((codes == 39) & ~ends)
    one, two = after[0, at], after[1, at]
    out[at[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    double = np.zeros(len(at), bool)
    for a, b in ("re", "ve", "ll"):
        double |= (one == ord(a)) & (two == ord(b))
    whole = at[double]
    out[whole[~ends[whole + 1]]] = LONG
    out[firsts] += 8
    return out


def piece_starts(symbol: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Where pieces begin, by composing the transitions block by block."""
    n = len(symbol)
    blocks = -(-n // BLOCK)
    padded = np.zeros(blocks * BLOCK, np.uint8)
    padded[:n] = symbol
    columns = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T)
    flat = table.ravel() & 7
    states = np.tile(np.arange(8, dtype=np.uint8), (blocks, 1))
    for column in columns:
        states = flat[(column.astype(np.uint8)[:, None] << 3) + states]
    entry = np.empty(blocks, np.uint8)
    state = ENDED
    for i, composed in enumerate(states.tolist()):
        entry[i] = state
        state = composed[state]
    begins = np.empty((BLOCK, blocks), bool)
    full = table.ravel()
    for i, column in enumerate(columns):
        after = full[(column << 3) + entry]
        begins[i] = after >= BEGINS
        entry = after & 7
    return np.flatnonzero(begins.T.ravel()[:n])


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: join the pair of lowest rank, leftmost first."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > 200:
        return _merge_long([piece[i:i + 1] for i in range(len(piece))], ranks)
    none = len(ranks) + 256
    find = ranks.get
    cuts = list(range(len(piece) + 1))
    pairs = [find(piece[i:i + 2], none) for i in cuts[:-2]]
    while pairs and (low := min(pairs)) < none:
        i = pairs.index(low)
        del cuts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = find(piece[cuts[i]:cuts[i + 2]], none)
        if i:
            pairs[i - 1] = find(piece[cuts[i - 1]:cuts[i + 1]], none)
    return [ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]


def _merge_long(parts: list[bytes], ranks: dict[bytes, int]) -> list[int]:
    """The same merges with a heap, for pieces of any length."""
    right, left = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    heap = []

    def offer(i):
        if 0 <= i and right[i] < len(parts):
            pair = parts[i] + parts[right[i]]
            if pair in ranks:
                heapq.heappush(heap, (ranks[pair], i, pair))

    for i in range(len(parts)):
        offer(i)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = right[i]
        if not parts[i] or j >= len(parts) or parts[i] + parts[j] != pair:
            continue
        parts[i], parts[j] = pair, b""
        right[i] = right[j]
        if right[i] < len(parts):
            left[right[i]] = i
        offer(left[i])
        offer(i)
    return [ranks[part] for part in parts if part]


class Encoder:
    """Encodes lists of texts; keeps the ids of pieces it has met."""

    def __init__(self, ranks: dict[bytes, int], runs: tuple[np.ndarray, np.ndarray]):
        self.ranks, self.table, self.known = ranks, transitions(), {}
        self.kinds = np.repeat(runs[1], runs[0])

    def pieces(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """All pieces of non-empty texts, and the number of pieces before each text's end."""
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        firsts = np.cumsum([0, *map(len, texts[:-1])])
        starts = piece_starts(symbols(codes, self.kinds[codes], firsts), self.table)
        bounds = [*starts.tolist(), len(joined)]
        return [joined[a:b] for a, b in zip(bounds, bounds[1:])], np.searchsorted(starts, np.append(firsts[1:], len(joined)))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts end to end and the end of each text among them;
        the index in its text's ids at which each piece begins, and the end of
        each text among the pieces."""
        full = [t for t in texts if t]
        if not full:
            none = np.zeros(len(texts), np.int64)
            return np.empty(0, np.int32), none, np.empty(0, np.int32), none
        if len(self.known) > MOST_PIECES:
            self.known.clear()
        pieces, ends = self.pieces(full)
        known, ranks = self.known, self.ranks
        for piece in set(pieces).difference(known):
            known[piece] = tuple(merge(piece.encode("utf-8", "replace"), ranks))
        parts = list(map(known.__getitem__, pieces))
        ids = np.fromiter(chain.from_iterable(parts), np.int32)
        upto = np.concatenate([[0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))])
        text_ends = upto[ends]
        begins = upto[:-1] - np.repeat(np.append(0, text_ends[:-1]), np.diff(ends, prepend=0))
        filled = np.cumsum([bool(t) for t in texts])
        return ids, np.append(0, text_ends)[filled], begins.astype(np.int32), np.append(0, ends)[filled]


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values, pa.int32()))


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of each whole text, and where its pieces begin among them.

    A null or empty text has no ids. ``piece_starts`` allows any run of whole
    pieces to be decoded alone: piece k has the ids from its start to the next.
    """
    ranks, runs = read_ranks(ranks_path), class_runs()

    def start():
        encoder = Encoder(ranks, runs)

        def make(texts):
            ids, ends, begins, piece_ends = encoder.encode(texts)
            return _lists(ids, ends), _lists(begins, piece_ends)

        return make

    return map_texts(docs, id_col, text_col, "ids array<int>, piece_starts array<int>", start)


def decode_ids(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The bytes behind each list of token ids, beside the ids packed as
    little-endian 32-bit integers; a null list has no bytes."""
    ranks = read_ranks(ranks_path)

    def run(batches):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        for batch in batches:
            packed, decoded = [], []
            for own in batch.column(1):  # one text at a time: Python numbers take ten times the room
                ids = own.values.to_numpy() if own.is_valid else np.empty(0, np.int32)
                packed.append(ids.astype("<u4").tobytes())
                decoded.append(b"".join(map(tokens.__getitem__, ids.tolist())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(packed, pa.binary()), pa.array(decoded, pa.binary())], [id_col, "packed", "decoded"]
            )

    narrow = encoded.select(F.col(id_col), F.col(ids_col).alias("_ids"))
    return narrow.mapInArrow(run, f"`{id_col}` {narrow.dtypes[0][1]}, packed binary, decoded binary")
