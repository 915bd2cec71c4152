"""The text operators on small rows, odd ones included, against brute force."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
import tiktoken

from logtables.llm import (
    byte_bpe, language_id, license_scan, ngram_join, packing, quality_rules, token_counts, topk_search, toxicity, warc,
)
from logtables.llm.tokens import PATTERN

TOKENIZERS = os.environ["TOKENIZER_DIR"]
VOCABULARY = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
RANKS = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
# Made-up texts: null, empty, blank, repeated, other scripts, one very long word.
ODD = [
    (1, None), (2, ""), (3, " \n\t"), (4, "It's 12 o'clock,\r\n\n  isn't it?"), (5, "It's 12 o'clock,\r\n\n  isn't it?"),
    (6, "数据 данные été 'Re'll"), (7, "x" * 30_000), (None, "a row without an id"),
]
SCHEMA = "doc_id long, text string, score string, kept int"


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with extra columns named like those that operators add."""
    return spark.createDataFrame([(*row, "s", 1) for row in ODD], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_library_and_decodes_to_the_text(odd, empty):
    ranks = byte_bpe.read_ranks(RANKS)
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(odd, RANKS)
    texts = dict(ODD)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode_ordinary(t or "") for i, t in texts.items()}
    assert {r.doc_id: r.decoded.decode() for r in byte_bpe.decode_ids(encoded, RANKS).collect()} == {i: t or "" for i, t in texts.items()}
    assert byte_bpe.encode_texts(empty, RANKS).isEmpty()
    encoder = byte_bpe.Encoder(ranks, byte_bpe.class_runs())
    random.seed(5)
    mixed = ["".join(random.choice("ab 's'tre'vell'm \n\t　12½é!?") for _ in range(random.randint(0, 12))) for _ in range(5_000)]
    ids, ends, _, _ = encoder.encode(mixed)
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == [library.encode_ordinary(t) for t in mixed]


def test_section_tokens_add_up_and_a_crossing_token_goes_to_the_larger_part(odd, empty):
    for r in token_counts.count_tokens(odd, VOCABULARY).collect():
        assert sum(s.tokens for s in r.sections) == r.n_tokens
    assert token_counts.count_tokens(empty, VOCABULARY).isEmpty()
    spans = np.array([0, 2, 6]), np.array([1, 5, 7])
    assert token_counts.tokens_by_section(*spans, np.array([0, 3]), 8).tolist() == [1, 2]
    assert token_counts.tokens_by_section(*spans, np.array([0, 4]), 8).tolist() == [2, 1]


def test_packing_places_every_piece_once_without_gaps(spark, odd, empty):
    many = odd.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + i, "word " * (i * 7 % 90)) for i in range(300)], "doc_id long, text string"))
    rows = packing.pack_documents(many, VOCABULARY, capacity=64).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in many.collect()}
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 64 + 1
    assert packing.pack_documents(empty, VOCABULARY).isEmpty()


def test_archives_give_back_their_pages(spark, tmp_path):
    # Made-up pages, one of which holds what looks like the start of a record.
    trap = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nb"
    pages = [(1, "http://a", "same"), (2, None, "same"), (3, "http://c d\n", None), (4, "http://d", trap), (5, "http://e", "é" * 50_000)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = {r.metadata.fields.split()[1]: r.answer for r in warc.read_captures(spark, str(tmp_path / "w")).collect()}
    for page_id, _, html in pages:
        answer, payload = got[str(page_id)], (html or "").encode()
        assert answer.payload_bytes == len(payload)
        assert answer.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert answer.payload == (None if page_id == 1 else payload)
    assert got["1"].record_type == "revisit" and got["1"].refers_to == got["2"].record_id


def test_records_that_name_each_other_and_pages_without_an_id(spark):
    record = "record_id string, record_type string, concurrent_to array<string>, refers_to string, target_uri string, block binary, payload_bytes long, payload_digest string"
    rows = [("q", "request", ["a"]), ("a", "response", ["q", "m"]), ("m", "metadata", []), ("b", "response", []), ("n", "metadata", ["b", "x"])]
    records = spark.createDataFrame([(*r, None, None, None, None, None) for r in rows], record)
    found = {(r.request and r.request.record_id, r.answer.record_id, r.metadata.record_id) for r in warc.assemble_captures(records).collect()}
    assert found == {("q", "a", "m"), (None, "b", "n")}


def test_pages_without_an_id_stay_apart(spark, tmp_path):
    pages = spark.createDataFrame([(None, None, "x"), (None, None, "x"), (1, None, "x")], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"))
    found = [(r.answer.record_type, r.metadata.fields.strip()) for r in warc.read_captures(spark, str(tmp_path / "w")).collect()]
    assert sorted(found) == [("response", "capture-id: 1"), ("revisit", "capture-id:"), ("revisit", "capture-id:")]
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_captures(spark, str(tmp_path / "none")).isEmpty()


def _similar(rows, similarity=0.8):
    sets = {}
    for i, text in rows:
        words = re.findall(r"\w+", (text or "").lower())
        n = min(5, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
    near = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j])} for i in sets}
    found = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        found[i] = (min(seen), len(near[i]))
    return found


@pytest.mark.parametrize("limits", [{}, {"small": 3, "large": 15, "block": 4}])
def test_similar_documents_equal_brute_force(spark, empty, limits):
    random.seed(9)
    word = lambda: random.choice("abcdefgh") + str(random.randrange(500))
    rows = [(i, t) for i, t in ODD if i]
    for family in range(12):
        base = [word() for _ in range(random.choice([6, 80, 200]))]
        for _ in range(random.choice([1, 5, 12])):
            copy = [w if random.random() > 0.012 else word() for w in base]
            rows.append((10 + len(rows), " ".join(copy)))
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string")
    got = ngram_join.similar_documents(docs, **limits).collect()
    assert {r.doc_id: (r.class_id, r.links) for r in got} == _similar(rows) and len(got) == len(rows)
    if not limits:
        assert ngram_join.similar_documents(empty).isEmpty()


def test_top_k_equals_brute_force_over_any_shards(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(400)] + [(1000, [0.1] * 6), (1001, [0.1] * 6)]
    odd = [(2000, None), (2001, [None, 1.0]), (2050, [float("nan")] * 6), (None, [1.0] * 6), (2100, [1.0] * 3), (7, rows[7][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    codes = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows}
    want = set()
    for i in (i for i in codes if i % 50 == 0):
        best = sorted((-int(codes[i] @ v), j) for j, v in codes.items() if j != i)[:5]
        want |= {(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)}
    for limits in ({}, {"shard_rows": 60, "query_rows": 3}):
        assert {tuple(r) for r in topk_search.top_k(table, **limits).collect()} == want


def test_quality_rules_follow_the_labels(spark, odd, empty):
    random.seed(1)
    text = lambda end: " ".join(f"w{random.randrange(10_000)}{end}" for _ in range(80))
    rows = [(i, text("###" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(301, None)], "doc_id long, quality int")
    assert all(r.kept == (r.doc_id % 4 > 0) for r in quality_rules.judge_quality(docs, labels).collect())
    judged = {r.doc_id: r for r in quality_rules.judge_quality(odd, labels).collect()}
    assert len(judged) == len(ODD) and judged[1].n_words == 0 and not judged[1].kept
    assert quality_rules.judge_quality(empty, labels.limit(0)).isEmpty()
    assert quality_rules._statistics("a b c\na b c\n#1") [:5] == (7, 8, 1, 1, 6)


def test_toxicity_learns_words_beginnings_and_sees_through_digits(spark, odd, empty):
    random.seed(3)
    plain = lambda: [f"w{random.choice('abcdefgh')}{random.choice('klmnop')}{random.choice('qrstuv')}" for _ in range(60)]
    rows = [(i, " ".join(plain() + (["grumbling", f"vexor{random.choice('abcd')}"] if i % 3 == 0 else []))) for i in range(300)]
    rows += [(1005, " ".join(plain() + ["GRUMBL1NG", "grumbling"])), (1010, " ".join(plain() + ["vexorzz", "vexorq"])), (1015, " ".join(plain()))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.judge_toxicity(docs, labels).collect()}
    assert all(got[i] == (i % 3 == 0) for i in range(300)) and (got[1005], got[1010], got[1015]) == (1, 1, 0)
    assert {r.score for r in toxicity.judge_toxicity(odd, labels.limit(0)).collect()} == {0.0}
    assert toxicity.judge_toxicity(empty, labels).isEmpty()
    lexicon = toxicity.Lexicon({" clown ": 5.0}, ("clown fish",))
    line = toxicity.fold("a clown fish and a clown")
    assert toxicity.density(line, lexicon.automaton()) == pytest.approx(500 / 6)


def test_languages_and_texts_without_letters(spark, odd, empty):
    random.seed(4)
    words = {"en": "the house with water and every day people think".split(), "de": "das haus mit wasser und jeden tag denken leute".split()}
    rows = [(i, " ".join(random.choices(words[lang], k=12)), lang) for i in range(200) for lang in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame(rows + [(500, "12 -- 3", None), (501, None, "en"), (502, "10² ½ ①", None)], "doc_id long, text string, lang string")
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    got = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows) and {got[i].lang_pred for i in (500, 501, 502)} == {"und"}
    assert {r.lang_pred for r in language_id.identify_languages(odd.selectExpr("doc_id", "text", "cast(null as string) lang"), model).collect()} == {"und"}
    table = language_id.PieceTable({"a": np.array([0.2]), "b": np.array([0.3]), "ab": np.array([0.1])}, 1)
    # "ab" is one piece, or two.
    assert np.exp(table.score(["ab"])[0, 0]) == pytest.approx(0.1 + 0.2 * 0.3)


def test_licenses_exact_and_misspelt(spark, odd, empty):
    texts = [(1, "Under the MIT License. under-the mit license"), (2, "Licensed under the GNU Generel Public Licence"), (3, None), (4, "commit license")]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels, got[1].score) == (2, 0, 4, "mit", 1.0)
    assert (got[2].n_base, got[2].labels) == (0, "gpl") and 0.9 < got[2].score < 1
    assert (got[3].n_words, got[3].labels, got[3].score) == (0, "", 0.0) and got[4].labels == ""
    assert license_scan.scan_licenses(odd).count() == len(ODD) and license_scan.scan_licenses(empty).isEmpty()


def test_a_misspelt_notice_is_found_beside_an_exact_one():
    scanner = license_scan.Scanner(license_scan.PHRASES, license_scan.NOTICES, 0.1)
    spans = scanner.scan("Mozila publik license. Mozilla Public License and a mozilla public licence")[-1]
    assert [(s["first_word"], s["last_word"], s["edits"]) for s in spans] == [(0, 2, 2), (3, 5, 0), (8, 10, 1)]


def test_long_texts_full_of_finds_take_seconds():
    scanner = license_scan.Scanner(license_scan.PHRASES, license_scan.NOTICES, 0.1)
    lexicon = toxicity.Lexicon({" clown ": 5.0}, ("clown fish",)).automaton()
    begun = time.monotonic()
    notices = 60_000
    result = scanner.scan("mozila public license under the mit license " * notices)
    assert result[1] == notices and len(result[-1]) == notices and result[3] == 7 * notices - 4
    assert toxicity.density(toxicity.fold("clown fish clown " * 120_000), lexicon) == pytest.approx(500 / 3)
    assert time.monotonic() - begun < 60


@pytest.mark.parametrize("seed", range(4))
def test_few_pieces_are_packed_as_well_as_possible(seed):
    random.seed(seed)
    for _ in range(40):
        pieces = sorted((random.randint(1, 12) for _ in range(random.randint(1, 9))), reverse=True)
        filled = packing.configurations(collections.Counter(pieces), 12)
        assert sum(n for c, n in filled for _ in [c]) <= fewest(pieces, 12) + (len(pieces) > 7)
        assert sum((collections.Counter({s: k * n for s, k in c.items()}) for c, n in filled), collections.Counter()) == collections.Counter(pieces)


def fewest(pieces, capacity) -> int:
    """The least number of sequences, by trying every place for each piece."""
    best = len(pieces)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(pieces):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= pieces[i]}:
            rest = list(rooms)
            rest.remove(room)
            place(i + 1, (*rest, room - pieces[i]))
        place(i + 1, (*rooms, capacity - pieces[i]))

    place(0, ())
    return best


def test_the_linear_program_fills_most_sequences():
    random.seed(8)
    demand = collections.Counter(min(1024, int(random.lognormvariate(5.5, 1)) + 1) for _ in range(20_000))
    demand.pop(1024)
    program = packing.linear_program(dict(demand), 1024)
    filled = packing.configurations(dict(demand), 1024)
    ways = {tuple(sorted(c, reverse=True)) for c in program}
    total = sum(n for _, n in filled)
    assert sum(n for c, n in filled if tuple(sorted(c.items(), reverse=True)) in ways) > total / 2
    assert total <= -(-sum(s * n for s, n in demand.items()) // 1024) + 5
