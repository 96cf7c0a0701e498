"""Operators on texts against plain-Python versions, on small made-up texts with odd rows."""

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cropcost.llm import (
    decontamination, near_duplicates, packing, pseudonyms, quality_model, quality_rules, token_counts,
)
from cropcost.llm.components import connected_components

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
VISIBLE = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n ", "one", "a b c a b c\n\na b\na b\n a b", "é" * 700 + " x" * 90, "## || \r\n|| ##", "THE the The", "\x1c \x85 b  c "]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice("crop field rain soil seed barley oats water mill price farm yield".split()) + str(draw.randrange(9)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = [prose(i, 40 + 13 * i) for i in range(12)]
    near = [base[5].replace(" ", "  ", 3) + f" tail{i}" for i in range(4)]
    return dict(enumerate([*ODD, *base, *near, base[3], base[3].upper(), prose(99, 3000)]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # An extra column whose name operators use inside.
    rows = [(i, t, "kept") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, matches string").repartition(3)


def test_rules(docs, texts):
    for r in quality_rules.judge(docs).collect():
        text = texts[r.doc_id] or ""
        words = VISIBLE.findall(text)
        seen = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        full = [x for x in text.split("\n") if VISIBLE.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r.kept and r.base_failed)


def test_cascade_gives_the_same_verdict_in_any_order():
    column = pa.array([prose(1, 80), "LOUD " * 80, "x ## " * 80, prose(2, 80)])
    sampled = quality_rules.Cascade(quality_rules.RULES).passes(column)
    ordered = quality_rules.Cascade(quality_rules.RULES[::-1], sample_bytes=0).passes(column)
    assert sampled.tolist() == ordered.tolist() == [True, False, False, True]


def test_decontamination(spark, docs, texts):
    items = [(1, texts[12]), (2, " ".join(texts[15].split()[20:45])), (3, "the"), (3, "the"), (4, None), (None, "one"), (5, "...")]
    tests = spark.createDataFrame(items, "item_id bigint, text string")
    known = collections.defaultdict(set)
    for i, t in items:
        words = WORD.findall(lower(t)) if i else []
        for j in range(max(1, len(words) - 12) if words else 0):
            known[tuple(words[j : j + 13])].add(str(i))
    for options in ({}, {"block_bytes": 600}):
        for r in decontamination.contamination_report(docs, tests, **options).collect():
            words, hit, found = WORD.findall(lower(texts[r.doc_id])), set(), set()
            for size in {len(w) for w in known}:
                for j in range(len(words) - size + 1):
                    if (window := tuple(words[j : j + size])) in known:
                        hit.update(range(j, j + size))
                        found |= known[window]
            digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
            assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(words), len(hit), len(found), digest)
            assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(words))
    left = decontamination.remove_contaminated(docs, tests)
    assert left.columns == docs.columns and 12 not in {r.doc_id for r in left.collect()}


def test_near_duplicates(docs, texts):
    sets = {}
    for i, t in texts.items():
        words = WORD.findall(lower(t))
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    copies = {i: min(j for j in texts if (WORD.findall(lower(texts[j])) or texts[j] or "") == (WORD.findall(lower(texts[i])) or texts[i] or "")) for i in texts}
    linked = collections.defaultdict(set)
    for a, b in itertools.combinations(sorted(set(copies.values())), 2):
        if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
            linked[a].add(b)
            linked[b].add(a)

    def reach(i):
        seen, todo = {i}, [i]
        while todo:
            new = linked[todo.pop()] - seen
            seen |= new
            todo += new
        return min(seen)

    want = {i: (reach(c), len(linked[c])) for i, c in copies.items()}
    assert max(n for _, n in want.values()) == 4
    for options in ({}, {"block_texts": 2}):
        got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs, **options).collect()}
        assert got == want
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {c for c, _ in want.values()}


def test_near_duplicates_among_texts_of_common_passages(spark, monkeypatch):
    # Made-up texts of 40 passages, each of which half of all texts have; every text has one near copy.
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 4)
    draw, rows = random.Random(1), []
    for i in range(150):
        words = [f"p{k}v{variant}w{w}" for k in range(40) for variant in [draw.randrange(2)] for w in range(8)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words[:-24], f"end{i}"]))]
    least = near_duplicates.sketch(pa.array([t for _, t in rows]))[1]
    keys = near_duplicates.first_buckets(least, 7, 0.8).to_pylist()
    scanned = [(i, near_duplicates._binary(own[None].astype(np.uint8))[0].as_py(), k) for (i, _), own, k in zip(rows, least, keys)]
    texts = spark.createDataFrame(scanned, "node bigint, sketch binary, keys array<bigint>")
    for block in (16_384, 40):
        monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", block)
        groups = {r.node: r.component for r in connected_components(near_duplicates.loose_links(texts, 0.8, 0.99)).collect()}
        assert sum(2 * i in groups and groups[2 * i] == groups.get(2 * i + 1) for i in range(150)) >= 0.99 * 150


def test_a_large_group_of_near_copies(spark):
    # Made-up near copies of one text, in which links cross blocks, and a chain that leads away from it.
    words = prose(4, 120).split()
    rows = [" ".join([*words[: i % 100], f"new{i}", *words[i % 100 + 1 :]]) for i in range(300)]
    rows += [" ".join([*words[9 * i :], *(f"other{k}" for k in range(9 * i))]) for i in range(1, 12)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    sets = [{tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for t in rows]
    links = [sum(5 * len(a & b) >= 4 * len(a | b) for b in sets) - 1 for a in sets]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, block_texts=70).collect()}
    assert [got[i].n_links for i in range(len(rows))] == links
    assert {r.class_id for r in got.values()} == {0}


def test_token_counts(docs, texts):
    scores = token_counts.zipf_scores([p.encode() for p in ["▁", "▁the", "e", "rain", "▁rain", "in", "a", "b", "ar", "ley", "▁bar", "é", "éé", "1", "12"]])
    worst, longest = min(scores.values()) - 10 * token_counts.SCORE_UNIT, max(map(len, scores))

    def split(word):
        best = [(0, 0)]
        for i in range(1, len(word) + 1):
            ways = [(best[i - 1][0] + worst, best[i - 1][1] - 1)]
            ways += [(best[i - n][0] + scores[p], best[i - n][1] - 1) for n in range(1, min(i, longest) + 1) if (p := word[i - n : i]) in scores]
            best.append(max(ways))
        return -best[-1][1]

    for r in token_counts.count_tokens(docs, scores).collect():
        words = VISIBLE.findall(texts[r.doc_id] or "")
        assert (r.n_words, r.n_tokens) == (len(words), sum(split(token_counts.WORD_MARK + w.encode()) for w in words))


def test_packing(docs, texts):
    import tokenizers

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    plain = tokenizers.Tokenizer.from_str(vocabulary)
    ids = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}
    rows, used = packing.pack(docs, vocabulary, capacity=256, keep_ids=True).collect(), collections.defaultdict(list)
    for r in rows:
        own = ids[r.doc_id][r.start : r.start + r.length]
        assert zlib.crc32(own.tobytes()) == r.ids_crc32 and own.tolist() == r.ids
        assert r.length == 256 or r.piece == 0
        used[r.sequence_id].append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for places in used.values():
        ends = np.cumsum([0, *[n for _, n in sorted(places)]])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 256
    assert len(used) <= -(-sum(map(len, ids.values())) // 256) + 1


def test_classifier_learns_and_scores_empty_texts(spark):
    rows = [(i, prose(i, 60) if i % 3 else prose(i, 60).replace(" ", "## ")) for i in range(240)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)] + [(None, 1), (5000, None)], "doc_id bigint, quality int")
    model = quality_model.train(docs, labels, dimensions=1 << 14)
    scores = {r.doc_id: r.score for r in quality_model.add_score(docs, model, "score").collect()}
    assert all((scores[i] >= 0.3) == (i % 3 > 0) for i in range(160, 240))
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1
    nothing = quality_model.train(docs, labels.limit(0), dimensions=1 << 14)
    assert {r.score for r in quality_model.add_score(docs, nothing, "score").collect()} == {0.5}


def test_pseudonyms(spark):
    # Numbers and addresses are made up for this test.
    made_up = ["+1 (988) 555-2485", "988-555-2485", "4041894974608795", "4041-8949-7460-8795", "42.144.35.254", "1984-02-29", "29.02.1984", "jo.doe7@mail8.example.com"]
    kept = ["4041894974608796", "300.1.1.1", "1984-02-30", "plain 12 text", "", None]
    docs = spark.createDataFrame(list(enumerate(made_up + kept)), "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymize(docs, "a key").collect()}
    assert [got[i + len(made_up)] for i in range(len(kept))] == kept
    for i, value in enumerate(made_up):
        assert got[i] != value and re.sub("[a-z]", "a", re.sub(r"\d+", "9", got[i])) == re.sub("[a-z]", "a", re.sub(r"\d+", "9", value))
    digits = [re.sub(r"\D", "", got[i]) for i in range(len(made_up))]
    assert digits[0][1:] == digits[1] and digits[2] == digits[3] and digits[5] == digits[6][4:] + digits[6][2:4] + digits[6][:2]
    assert sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits[2]))) % 10 == 0
    octets = spark.createDataFrame([(i, f"10.0.{i // 256}.{i % 256}") for i in range(600)], "doc_id bigint, text string")
    assert pseudonyms.pseudonymize(octets, "a key").select("text").distinct().count() == 600


def test_pseudonyms_of_neighbouring_numbers(spark):
    # Numbers and addresses are made up for this test.
    card, date, phone, mail = "4041 8949 7460 8795", "2024-01-05", "988-555-2485", "12jo@mail8.example.com"
    plain = card.replace(" ", "")
    rows = [
        [card], [date], [phone], [mail], [plain], [plain, " 124"], [card, " 12/27"], ["12 ", card], [date, " ", "2024-02-05"], ["17 ", date, " ", plain],
        ["12 ", phone, " 1234"], [card, " ", mail], [card, " ", "01/05/2024"], [card, " ", card, " 7"], ["1" * 30000],
    ]
    docs = spark.createDataFrame([(i, "".join(r)) for i, r in enumerate(rows)], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymize(docs, "a key").collect()}
    new = {rows[i][0]: got[i] for i in range(5)}
    assert all(a != b for a, b in new.items())
    y, m, d = new[date].split("-")
    new["01/05/2024"] = f"{m}/{d}/{y}"
    new["2024-02-05"] = got[8][-10:]
    assert new["2024-02-05"] != "2024-02-05"
    assert [got[i] for i in range(len(rows))] == ["".join(new.get(part, part) for part in r) for r in rows]


def test_empty_tables(spark, docs):
    none, tests = docs.limit(0), spark.createDataFrame([], "item_id bigint, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert decontamination.contamination_report(none, tests).count() == 0
    assert decontamination.remove_contaminated(docs, tests).count() == docs.count()
    assert quality_rules.judge(none).count() == 0
    assert token_counts.count_tokens(none, {b"a": 1}).count() == 0
