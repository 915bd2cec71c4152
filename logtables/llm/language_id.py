"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary,
estimated from labelled texts. The probability of a word in a language is the
sum over all ways to cut it into pieces, which a forward pass adds up for many
words at once; a text's is the product over its words.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtables.llm.texts import bounded_sample, crc_of_id, map_texts

# A longer run of letters is scored in parts of 63.
WORD = regex.compile(r"\p{L}{1,63}")
START = "▁"  # the vocabulary marks the start of a word with it
SCALE = 1e3  # for each character, to keep products within floating-point range
UNKNOWN = 1e-6
FACTOR = np.uint64(0x9E3779B97F4A7C15)
MOST_WORDS = 1_000_000


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class PieceTable:
    """Finds the pieces among all parts of words by their rolling hash."""

    def __init__(self, probabilities: dict[str, np.ndarray], n_languages: int):
        by_length: dict[int, list[str]] = {}
        for piece in probabilities:
            by_length.setdefault(len(piece), []).append(piece)
        self.n_languages = n_languages
        self.tables = {}
        for length in {1, *by_length}:
            pieces = by_length.get(length, [])
            hashes = self.hashes(self.codes(pieces, length), length)[:, 0] if pieces else np.empty(0, np.uint64)
            order = np.argsort(hashes)
            values = np.array([probabilities[pieces[i]] for i in order]).reshape(-1, n_languages) * SCALE ** length
            self.tables[length] = hashes[order], np.vstack([values, np.full(n_languages, UNKNOWN * SCALE if length == 1 else 0.0)])
        self.longest = max(self.tables)

    @staticmethod
    def codes(words: list[str], length: int) -> np.ndarray:
        return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length).astype(np.uint64)

    @staticmethod
    def hashes(codes: np.ndarray, length: int, shorter: np.ndarray | None = None) -> np.ndarray:
        """Of every part of ``length`` characters; from those one shorter if given."""
        if shorter is not None:
            return shorter[:, :-1] * FACTOR + codes[:, length - 1:]
        held = codes
        for i in range(2, length + 1):
            held = held[:, :-1] * FACTOR + codes[:, i - 1:]
        return held

    def score(self, words: list[str]) -> np.ndarray:
        """Log probability of words of one length in each language."""
        length = len(words[0])
        codes, held, emitted = self.codes(words, length), None, {}
        for size in range(1, min(length, self.longest) + 1):
            held = self.hashes(codes, size, held) if size > 1 else codes
            if size in self.tables:
                known, values = self.tables[size]
                at = np.minimum(np.searchsorted(known, held), max(len(known) - 1, 0))
                found = known[at] == held if len(known) else np.zeros(held.shape, bool)
                emitted[size] = values[np.where(found, at, len(known))]
        forward = [np.ones((len(words), self.n_languages))]
        for end in range(1, length + 1):
            total = 0
            for size, values in emitted.items():
                if size <= end:
                    total = total + forward[end - size] * values[:, end - size]
            forward.append(total)
        return np.log(forward[length]) - length * np.log(SCALE)


class Identifier:
    def __init__(self, languages: list[str], priors: np.ndarray, probabilities: dict[str, np.ndarray]):
        self.languages, self.priors = languages, np.log(priors)
        self.table = PieceTable(probabilities, len(languages))
        self._forget()

    def _forget(self):
        self.known, self.scores = {}, np.empty((0, len(self.languages)))

    def _learn(self, words: list[str]) -> None:
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        parts = [self.scores]
        for same in by_length.values():
            for i in range(0, len(same), 20_000):
                chunk = same[i:i + 20_000]
                parts.append(self.table.score([START + w for w in chunk]))
                self.known.update(zip(chunk, range(len(self.known), len(self.known) + len(chunk))))
        self.scores = np.vstack(parts)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        words = list(map(words_of, texts))
        if len(self.known) > MOST_WORDS:
            self._forget()
        flat = [w for own in words for w in own]
        self._learn(list(set(flat).difference(self.known)))
        at = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        sums = np.vstack([np.zeros(len(self.languages)), np.cumsum(self.scores[at], axis=0)])
        ends = np.cumsum(sizes)
        totals = sums[ends] - sums[ends - sizes] + self.priors
        odds = np.exp(totals - totals.max(axis=1, keepdims=True))
        best = totals.argmax(axis=1)
        sure = odds.max(axis=1) / odds.sum(axis=1)
        return (
            [self.languages[b] if n else "und" for b, n in zip(best, sizes)],
            [float(p) if n else 0.0 for p, n in zip(sure, sizes)],
        )


def piece_counts(docs: DataFrame, model: bytes, text_col: str, lang_col: str) -> DataFrame:
    """How often each language's texts use each piece, by lang and piece; null
    pieces count the texts."""

    def run(batches):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        words: dict[str, Counter] = {}
        counts: Counter = Counter()
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words.setdefault(lang, Counter()).update(words_of(text))
                counts[lang, None] += 1
        for lang, own in words.items():
            distinct = list(own)
            for word, cut in zip(distinct, pieces.encode(distinct, out_type=str, num_threads=1)):
                for piece in cut:
                    counts[lang, piece] += own[word]
        rows = [(lang, piece, n) for (lang, piece), n in counts.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.string(), pa.string(), pa.int64()))], ["lang", "piece", "n"])

    narrow = docs.select(F.col(text_col).cast("string"), F.col(lang_col).cast("string"))
    return narrow.mapInArrow(run, "lang string, piece string, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))


def train(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    most_training_rows: int = 50_000,
) -> Identifier | None:
    """Piece probabilities from about ``most_training_rows`` labelled texts at most.

    What reaches the driver is bounded by languages times vocabulary. None if
    no text has a language.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(id_col, text_col, lang_col)
    counts = piece_counts(bounded_sample(labelled, id_col, most_training_rows), model, text_col, lang_col).collect()
    languages = sorted({r.lang for r in counts})
    if not languages:
        return None
    reader = sentencepiece.SentencePieceProcessor(model_proto=model)
    ordinary = [i for i in range(reader.get_piece_size()) if not (reader.is_control(i) or reader.is_byte(i) or reader.is_unknown(i))]
    pieces = sorted({p for p in map(reader.id_to_piece, ordinary) if WORD.fullmatch(p.lstrip(START)) and p == p.lower()} | {START})
    index = {p: i for i, p in enumerate(pieces)}
    seen, texts = np.full((len(pieces), len(languages)), 0.1), np.zeros(len(languages))
    for r in counts:
        if r.piece is None:
            texts[languages.index(r.lang)] += r.n
        elif r.piece in index:
            seen[index[r.piece], languages.index(r.lang)] += r.n
    return Identifier(languages, texts / texts.sum(), dict(zip(pieces, seen / seen.sum(axis=0))))


def identify_languages(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    most_training_rows: int = 50_000,
) -> DataFrame:
    """The likeliest learned language of each whole text, and how likely it is.

    A third of the rows, dealt by the CRC-32 of their id, is held out of
    training. A text without a letter, or any text if no row has a language,
    is ``und`` with score 0.
    """
    held_out = F.coalesce(crc_of_id(id_col) % 3 == 1, F.lit(False))
    identifier = train(docs.where(~held_out), model_path, id_col, text_col, lang_col, most_training_rows)

    def start():
        if identifier is None:
            return lambda texts: (["und"] * len(texts), [0.0] * len(texts))
        return identifier.predict

    return map_texts(docs, id_col, text_col, "lang_pred string, score double", start).withColumn("held_out", held_out)
