"""Order-preserving packing against the tokenizer itself and a search over all windows, on made-up texts."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cropcost.llm import queries, window_packing

ODD = [
    None, "", " \n\t ", "a", "Don't 'tis 5's x''s \"'quoted'\" 12ab34 e.g. U.S.A.!", "Çà et là… l'été, naïve—déjà 5€ ½ ٣٤",
    "é É 5́ '́s ſ K İ ΟΔΟΣ", "<|endoftext|> <|startoftext|>x", "你好。世界。 これ", "\x1c\x85 　b c d", "'" * 40 + "s",
    "x" * 9000, "!?" * 3000, "one. " * 5000, "no end " * 4000,
]


def padding(length, capacity):
    return 0 if length & (length - 1) == 0 else capacity - length


@pytest.fixture(scope="module")
def tokenizer():
    made = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    made.encode_special_tokens = True
    return made


def check(spark, tokenizer, texts, partitions):
    rows = [(str(i), t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "name string, body string, start int").repartition(partitions)
    got = window_packing.pack_in_order(docs, queries.word_vocabulary(), doc_id="name", text="body", keep_ids=True).collect()
    whole = {str(i): [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        own = whole[r.doc_id][r.start : r.start + r.length]
        assert r.ids == own and r.doc_tokens == len(whole[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for name, ids in whole.items():
        assert sum(n for _, n in pieces[name]) == len(ids)
    lengths = []
    for found in sequences.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= window_packing.SEQUENCE_TOKENS
        lengths.append(end)
    return lengths


def test_odd_texts(spark, tokenizer):
    check(spark, tokenizer, ODD, 3)


def test_little_padding_over_many_blocks(spark, tokenizer):
    draw = random.Random(3)
    sentence = lambda: " ".join(draw.choice(["field", "Rain", "soil", "barley"]) for _ in range(draw.randint(3, 30))) + draw.choice(".!?\n")
    texts = [" ".join(sentence() for _ in range(draw.randint(1, 200))) for _ in range(300)]
    lengths = check(spark, tokenizer, texts, 1)
    assert sum(padding(n, 2048) for n in lengths) < 0.03 * sum(lengths)


def test_windows_cost_least():
    draw = random.Random(7)
    for _ in range(60):
        capacity = 16
        places = np.cumsum([0, *(draw.randint(1, 7) for _ in range(draw.randint(1, 40)))])
        penalties = np.array([0, *(draw.choice([0, 2, 5]) for _ in places[1:])])

        def cost(chosen):
            bounds = [0, *places[chosen].tolist()]
            return sum(padding(b - a, capacity) for a, b in zip(bounds, bounds[1:])) + sum(penalties[chosen].tolist()) + len(chosen)

        best = [0]
        for j in range(1, len(places)):
            best.append(min(
                best[i] + padding(int(places[j] - places[i]), capacity) + int(penalties[j]) + 1 for i in range(j) if places[j] - places[i] <= capacity
            ))
        chosen = window_packing.choose_windows(places, penalties, capacity, per_sequence=1)
        assert chosen[-1] == len(places) - 1
        assert max(np.diff([0, *places[chosen]])) <= capacity
        assert cost(chosen) == best[-1]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert window_packing.pack_in_order(docs, queries.word_vocabulary()).collect() == []
