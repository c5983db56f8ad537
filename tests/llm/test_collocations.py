"""Phrase mining against counting every phrase, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from oodscope.llm import collocations as co


def slow_collocations(rows, min_count, top):
    """All phrases counted one by one, with exact integers."""
    seen = {}
    for lang, text in rows:
        found = seen.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            found.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in seen.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: c for p, c in f.items() if len(p) > 1 and c >= min_count}
        ranked = []
        for p, a in often.items():
            inside = any(len(q) > len(p) and c >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, c in often.items())
            if not inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, left, right, n, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])}
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["New", "york", "state", "of", "the", "é", "É", "a-b", "x y", "\u0085", "z"]
    rows = [(rng.choice(["en", "en", "fr", None, "und"]),
             "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ","]) for _ in range(rng.randint(0, 60))))
            for _ in range(150)]
    same = ("en", "to be or not to be that is here, to be or not")
    return [*rows, *[same] * 30, ("en", None), ("fr", ""), (None, " .\n"), ("de", "one two"), ("empty", None)]


@pytest.mark.parametrize("sample", [0.3, 0.01, 1.0])
def test_phrases_match_counting_them_all(spark, texts, sample):
    docs = spark.createDataFrame([(lang, text, 1, "clash") for lang, text in texts], "lang string, text string, n int, phrase string").repartition(5)
    found = co.collocations(docs, min_count=6, top=40, sample=sample)
    assert {tuple(r) for r in found.collect()} == slow_collocations(texts, 6, 40)


def test_long_texts_are_counted_in_parts(spark, texts, monkeypatch):
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [", ".join(t or "" for _, t in texts)]})
    whole = [w for words, _, _ in co._chunks([batch]) for w in words]
    monkeypatch.setattr(co, "CHUNK_BYTES", 100)
    parts = [words for words, _, _ in co._chunks([batch])]
    assert len(parts) > 10 and [w for p in parts for w in p] == whole


def test_no_documents_give_no_phrases(spark):
    assert co.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
