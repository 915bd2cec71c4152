"""Find short license notices in texts, also where they are misspelt.

Exact phrases are searched word by word. For the longer notices some edits are
allowed: a notice with at most k edits has at least one of its k + 1 parts
unchanged, so one pass for all parts of all notices finds the candidates, and
bounded-error matching checks the edits around each one.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from logtables.llm.texts import map_texts

# Bytes of words: digits, lower-case ASCII letters and everything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "spans array<struct<label:string,first_word:long,last_word:long,edits:int>>"
)


def parts_of(notice: str, edits: int) -> list[str]:
    """The notice in edits + 1 parts of about equal length."""
    cuts = [round(i * len(notice) / (edits + 1)) for i in range(edits + 2)]
    return [notice[a:b] for a, b in zip(cuts, cuts[1:])]


class Scanner:
    def __init__(self, phrases: dict[str, str], notices: dict[str, str], edit_share: float):
        self.phrases = [(f" {' '.join(p.split())} ", label) for p, label in phrases.items()]
        self.notices = []
        seeds: dict[str, list[tuple[int, int]]] = {}
        for k, (notice, label) in enumerate(notices.items()):
            edits = int(len(notice) * edit_share)
            pattern = regex.compile(rf"(?b)(?<= )(?:{regex.escape(notice)}){{e<={edits}}}(?= )")
            self.notices.append((pattern, label, len(notice), edits))
            at = 0
            for part in parts_of(notice, edits):
                seeds.setdefault(part, []).append((k, at))
                at += len(part)
        self.automaton = ahocorasick.Automaton()
        for part, found in seeds.items():
            self.automaton.add_word(part, (len(part), found))
        if seeds:
            self.automaton.make_automaton()

    def near(self, text: str):
        """(start, end, label, edits, length of the notice) of notices.

        Seeds of one notice whose beginnings lie within a few edits are one
        candidate, so a window is never much longer than its notice.
        """
        starts: dict[int, list[int]] = {}
        for end, (size, found) in self.automaton.iter(text) if len(self.automaton) else ():
            for k, at in found:
                starts.setdefault(k, []).append(end + 1 - size - at)
        for k, places in starts.items():
            pattern, label, length, edits = self.notices[k]
            found, covered = [], -1
            for start in sorted(places):
                if start <= covered:
                    continue
                covered = start + 2 * edits
                m = pattern.search(text, max(0, start - edits - 1), min(len(text), covered + length + edits + 2))
                if m and found and m.start() < found[-1].end():
                    if sum(m.fuzzy_counts) < sum(found[-1].fuzzy_counts):
                        found[-1] = m
                elif m:
                    found.append(m)
            yield from ((m.start(), m.end(), label, sum(m.fuzzy_counts), length) for m in found)

    def scan(self, text: str | None) -> tuple:
        words = WORD.findall((text or "").encode("utf-8", "replace").lower())
        line = b" ".join([b"", *words, b""]).decode("utf-8", "replace")
        found = []
        for phrase, label in self.phrases:
            at = line.find(phrase)
            while at >= 0:
                found.append((at, label))
                at = line.find(phrase, at + 1)
        near = list(self.near(line))
        # Word n follows space n; the positions of all spaces are needed for texts with a find only.
        spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), "<u4") == 32) if found or near else None
        word = lambda at: int(np.searchsorted(spaces, at))
        places, labels = [word(at) for at, _ in found], {label for _, label in found}
        spans = [
            {"label": label, "first_word": word(start) - 1, "last_word": word(end) - 1, "edits": edits}
            for start, end, label, edits, _ in near
        ]
        best = max([float(bool(places)), *(1 - edits / length for *_, edits, length in near)])
        join = lambda found: ",".join(sorted(found))
        return (
            len(words), len(places), min(places, default=None), max(places, default=None),
            join(labels), join(labels | {s["label"] for s in spans}), best, spans,
        )


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] | None = None,
    notices: dict[str, str] | None = None, edit_share: float = 0.1,
) -> DataFrame:
    """Exact phrases and nearly exact notices of each whole text.

    Words are runs of digits, letters and characters beyond ASCII; A-Z are
    lower-cased and all else separates them. ``n_base`` counts the places of exact phrases, and
    ``first_word`` and ``last_word`` are where the first and the last begin.
    ``edit_share`` of a notice's characters may be edits. ``score`` is 1 for
    an exact phrase, else the share of the best notice that needed no edit.
    A null or empty text has no words, empty labels and score 0.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices

    def start():
        scanner = Scanner(phrases, notices, edit_share)
        return lambda texts: list(zip(*map(scanner.scan, texts)))

    return map_texts(docs, id_col, text_col, SCHEMA, start)
