"""Packed sequences hold every id once and need no padding; ids are the tokenizer's own."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

from oodscope.llm import packing


@pytest.mark.parametrize("counts", [{}, {1: 1}, {2047: 3}, {700: 1000, 1500: 800, 3: 1}, {k: k % 7 for k in range(1, 2048)}, {1024: 2, 512: 1}])
def test_plan_fills_every_pack(counts):
    held, taken = defaultdict(list), Counter()
    for tail, first, last, skip, length, pack, at in packing.plan_packs(counts):
        for i in range(last - first + 1):
            held[pack + i].append((at, length))
            taken[tail, first + i] += length
    assert taken == {(length, rank): length for length, n in counts.items() for rank in range(n)}
    sizes = []
    for parts in held.values():
        end = 0
        for at, length in sorted(parts):
            assert at == end
            end += length
        sizes.append(end)
    small = [x for x in sizes if x != packing.SEQUENCE]
    assert all(x & (x - 1) == 0 for x in small) and len(small) == len(set(small))


def test_plan_does_not_grow_with_the_documents():
    counts = {k: 50 + k % 13 for k in range(1, 2048)}
    assert len(packing.plan_packs({k: n * 10**6 for k, n in counts.items()})) < 3 * len(packing.plan_packs(counts))


def test_pieces_hold_each_id_once(spark):
    from tokenizers import Tokenizer
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["one", "Two's", "3", "é漢", "<|endoftext|>", "\n\n", "x" * 30], k=rng.choice([0, 3, 40, 41, 900])))
             for _ in range(200)]
    texts += [None, "", "same text"] * 5 + [" " * 1_200_000 + "x", "a" * 5000]
    ids = list(range(len(texts) - 1)) + [None]
    docs = spark.createDataFrame(list(zip(ids, texts, ids)), "doc_id long, text string, part long").repartition(4)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for i, t in zip(ids, texts)}

    rows = packing.pack(docs, sequence=64).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.tokens) and r.doc_tokens == len(expected[r.doc_id])
        found[r.doc_id].append((r.start, r.tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in expected.items():
        at = 0
        for start, tokens in sorted(found[i]):
            assert start == at
            at += len(tokens)
        assert [x for _, tokens in sorted(found[i]) for x in tokens] == ids
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        assert [at for at, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:k]) for k in range(len(parts))]
    assert Counter(size for parts in sequences.values() if (size := sum(n for _, n in parts)) != 64).most_common(1)[:1] in ([], *(
        [[(1 << k, 1)] for k in range(6)]))


def test_no_documents_need_no_sequences(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
