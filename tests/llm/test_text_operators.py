"""Tokenizers, language, toxicity, page text and url filters against libraries, labels and plain rules."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from oodscope.llm import language_id, main_text, token_files, toxicity, url_filter
from oodscope.llm.labelled_pages import MARK, labelled_pages
from oodscope.llm.sentencepiece_stream import StreamingEncoder, encode_and_decode
from oodscope.llm.texts import SLAB_CHARS

PARTS = ["a", "It", "th", "'s", "'", " ", "  ", "\n", "\t", "é", "É", "Σ", "é", "»", ",", "_", "1", "²", "日", "!", "<|endoftext|>", "İ", "aaaa"]


def odd_texts(n: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 50))) for _ in range(n)] + ["th" * 3000, " " * 100]


def test_streaming_pieces_equal_the_library():
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ours, library = StreamingEncoder(path), SentencePieceProcessor(model_file=path)
    for text in odd_texts(1000):
        ids = ours.encode(text)
        assert ids.tolist() == library.encode(text)
        assert ours.decode(ids) == text


def test_pieces_of_a_long_text_with_runs_of_spaces():
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = "x = 1" + ("ab" + " " * 14) * (SLAB_CHARS // 16 + 100)
    assert text[SLAB_CHARS - 1:SLAB_CHARS + 1] == "  "
    ids = StreamingEncoder(path).encode(text)
    assert ids.tolist() == SentencePieceProcessor(model_file=path).encode(text)


def test_pieces_of_null_and_empty_texts(spark):
    rows = encode_and_decode(spark.createDataFrame([(1, None), (2, ""), (None, "a b")], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.n_ids, r.decoded) for r in rows} == {(1, 0, ""), (2, 0, ""), (None, 2, "a b")}


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer
    tokenizer_file, path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), str(tmp_path / "tokens")
    texts = [*odd_texts(300), None]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, part string").repartition(4)
    token_files.write_token_files(docs, path, tokenizer_file)
    tokenizer, start = Tokenizer.from_file(tokenizer_file), 0
    rows = {r.doc_id: r for r in token_files.read_tokens(spark, path).collect()}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (rows[i].start, rows[i].n_tokens, rows[i].tokens) == (start, len(ids), ids)
        start += len(ids)
    assert {r.doc_id for r in token_files.read_tokens(spark, path, 10, 12).collect()} == {10, 11, 12}
    assert token_files.read_positions(spark, path).agg(F.max("start")).first()[0] == rows[len(texts) - 1].start
    file = next(str(p) for p in (tmp_path / "tokens").glob("part-*.parquet") if pq.read_metadata(p).num_rows)
    columns = {c.path_in_schema: c for c in (pq.read_metadata(file).row_group(0).column(i) for i in range(5))}
    assert "RLE_DICTIONARY" in columns["tokens.list.element"].encodings and "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert columns["doc_id"].has_offset_index and columns["doc_id"].has_column_index


def test_token_ids_of_odd_units_in_small_slabs(monkeypatch):
    from tokenizers import Tokenizer
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encoder, draw = Tokenizer.from_file(tokenizer_file), token_files.WordEncoder(tokenizer_file), random.Random(3)
    pieces = ["'", "'s", "'LL", "\u2019", "\u2014", "a", "J", "\u030c", "\u0301", "I", "\u0130", "\u03a3", "\u00e9", "\u212a", "_", ".", "=", "\u0338",
              "<|endoftext|>", "<|ENDOFTEXT|>", "7", "\u00bd", " ", " ", "\n", "\t", "\x1c", "\x85", "\u00a0", "\u4e2d", "word"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(15))) for _ in range(3000)]
    want = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for size in (5, 300, 1 << 20):
        monkeypatch.setattr(token_files, "SLAB_BYTES", size)
        ids, sizes = encoder.encode([text.encode() for text in texts])
        assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == want


def test_repeated_words_are_looked_up_once():
    class Counted(dict):
        asked = 0

        def __getitem__(self, unit):
            self.asked += 1
            return super().__getitem__(unit)

        def forget(self, limit):
            pass

    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder.known = Counted({b"red": b"\1\0\0\0", b"kite": b"\2\0\0\0\3\0\0\0"})
    ids, sizes = encoder.encode([b"Red kite red", b"", b"kite " * 1000])
    assert ids.tolist() == [1, 2, 3, 1] + [2, 3] * 1000 and sizes.tolist() == [4, 0, 2000]
    assert encoder.known.asked == 2


def test_language_on_held_out_documents(spark, sf01):
    judged = language_id.document_languages(spark, sf01).where("held_out").join(spark.read.parquet(f"{sf01}/documents.parquet"), "doc_id")
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.93


def test_language_of_texts_without_letters(spark):
    rows = [("some english words here", "en"), ("ein paar deutsche worte", "de"), (None, "en"), ("12 !", None), ("", None), ("½ ² Ⅷ", None)]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("_p", F.lit(1)).withColumn("score", F.lit("old"))
    judged = language_id.with_language(docs, language_id.learn_dictionaries(docs)).collect()
    assert [r.lang_pred for r in judged] == ["en", "de", "und", "und", "und", "und"] and all(0 <= r.score <= 1 and r._p == 1 for r in judged)
    assert language_id.keep_identified(docs).count() == 2 and language_id.keep_identified(docs.limit(0)).count() == 0


def test_texts_in_an_unlearned_language_are_rejected(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").withColumn("truth", F.col("lang"))
    kept = language_id.keep_identified(docs.withColumn("lang", F.expr("nullif(lang, 'en')")))
    count = lambda table: {(r.unlearned, r.short): r["count"] for r in table.groupBy(
        (F.col("truth") == "en").alias("unlearned"), (F.char_length("text") < 500).alias("short")).count().collect()}
    before, after = count(docs), count(kept)
    assert before[True, True] > 10 and before[True, False] > 100
    assert after.get((True, True), 0) < 0.2 * before[True, True] and after.get((True, False), 0) < 0.02 * before[True, False]
    assert after[False, True] > 0.8 * before[False, True] and after[False, False] > 0.97 * before[False, False]


def test_language_score_does_not_fall_with_length(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    known = tuple(language_id.learn_dictionaries(docs).items())
    text = " ".join(r.text for r in docs.where("lang = 'en'").orderBy("doc_id").select("text").collect())
    (lang, score), parts = language_id.identify(text, known), [text[k:k + 20_000] for k in range(0, len(text), 20_000)]
    assert len(text) > 1_000_000 and lang == "en"
    assert abs(score - np.mean([language_id.identify(part, known)[1] for part in parts])) < 0.02


def test_toxicity_learns_words_in_all_forms(spark):
    rng = random.Random(2)  # invented words; "zork" stands for an insult
    def text(bad: bool) -> str:
        return " ".join([f"w{'abcdefghij'[rng.randrange(10)]}" for _ in range(30)] + [f"zork{rng.choice('abcdefgh')}"] * bad)
    rows = [(i, text(i % 4 == 0), i % 3 % 2, int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    labels = table.drop("text")
    chain = toxicity.fit_chain(table.select("doc_id", "text", F.lit("clash").alias("toxic")), labels)
    unseen = spark.createDataFrame([("wa wb zorkz",), ("wa wb wc",), (None,)], "text string")
    assert [r.toxicity[1] > 0.5 for r in toxicity.with_toxicity(unseen, chain).collect()] == [True, False, False]
    clashing = table.select("doc_id", "text", F.lit(1).alias("toxicity"), F.lit(2).alias("row"))
    kept = toxicity.keep_clean(clashing, labels)
    assert kept.columns == clashing.columns and kept.count() == 300
    nothing = toxicity.fit_chain(table, labels.limit(0))
    assert toxicity.with_toxicity(unseen, nothing).first().toxicity == [0.5, 0.5]


def test_repeated_labels_and_texts_count_once(spark):
    docs = spark.createDataFrame([(1, "zork"), (1, "zork"), (2, "zork"), (3, None), (4, "fine")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0, 0), (1, 0, 1), (2, 1, 0), (3, 1, 1), (4, None, 0), (9, 1, 1)], "doc_id long, quality int, toxic int")
    # One text is left, of good quality never and toxic at least once.
    first, second = toxicity.with_toxicity(docs.limit(1), toxicity.fit_chain(docs, labels)).first().toxicity
    assert first < 0.5 < second


def test_main_text_on_unseen_labelled_pages():
    model, wrong, total = main_text.default_model(), 0, 0
    for page in labelled_pages(100, seed=77):
        blocks = main_text.leaf_blocks(page)
        truth = [b.text.startswith(MARK) for b in blocks]
        for b in blocks:
            b.text = b.text.removeprefix(MARK)
        wrong += int(np.sum(np.array(truth) != model.label(blocks)))
        total += len(blocks)
    assert wrong / total < 0.03


def test_main_text_of_a_page_with_everything():
    html = ('<html><head><title>t</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav><script>var t="</p>";</script>'
            '<article><h1>A &amp; B</h1><p><b>First  line.<br>\n more.<p>Second &eacute;&#33;</article><footer>&copy; Me</footer>')
    model = main_text.default_model()
    assert main_text.main_text(html, model) == "A & B\n\nFirst line. more.\n\nSecond é!"
    assert main_text.main_text(None, model) == main_text.main_text("", model) == main_text.main_text("<nav><a>Home</a></nav>", model) == ""


def test_main_text_of_odd_tags():
    model, text = main_text.default_model(), "This sentence is one of the article's own and goes on for a while."
    for tag in ("<p title=don't>", '<p class="x>', "<p class='x>", '<p data-a="1>2" b=\'<i>\'>', "<p a = \"b>c\" >", "<!--><p>", "</ x><p>", "<p a=1/b='>"):
        page = f'<body><article>{tag}{text}</p><p id="second">{text}</p></article></body>'
        assert main_text.main_text(page, model) == f"{text}\n\n{text}", tag


def test_pages_with_many_stray_tags_take_time_in_proportion():
    def seconds(n: int) -> float:
        start = time.process_time()
        main_text.leaf_blocks("<div>" * n + "x" + "</p>" * n + "<b><div>" + "<i>" * n + "</b>" * n + "<p class='x>" * n + "<a b= " * n)
        return time.process_time() - start
    seconds(100)
    assert seconds(32_000) < 40 * seconds(4_000)


def test_toxicity_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    judged = toxicity.with_toxicity(docs.where(held_out).select("doc_id", "text"), toxicity.fit_chain(docs, labels.where(~held_out)))
    found = judged.join(labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id") \
                  .select((F.col("toxicity")[1] >= 0.5).alias("said"), (F.col("toxic") == 1).alias("is")).toPandas()
    assert found["is"].sum() > 30
    assert (found.said & found["is"]).sum() > 0.8 * found["is"].sum() and (found.said & ~found["is"]).sum() < 0.02 * len(found)


def test_urls_match_plain_rules(spark):
    rng = random.Random(4)
    urls = [f"http://{h}{p}{q}" for h in ("example.com", "www.example.com", "WWW.Example.com", "a.www.example.com", "x.net", "net", "notnet", "com", "")
            for p in ("", "/", "/en", "/en/", "/en/1", "/es/2", "/fr/") for q in ("", "?a=/en/", "#x")] + [None, "no scheme", "://com/"]
    rng.shuffle(urls)
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filter.judge_urls(pages, rules).collect():
        fits = [(len(h + p), h + p, v) for h, p, v in url_filter.RULES if ("." + r.host).endswith("." + h) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "allow"))
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_a_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    cascade = url_filter.FilterCascade(universe.where("hash(key) % 7 = 0"), universe)
    assert len(cascade.levels) > 1
    assert universe.where(cascade.holds(F.col("key")) != F.expr("hash(key) % 7 = 0")).count() == 0
