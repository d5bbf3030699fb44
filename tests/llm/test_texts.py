import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import edit_counts, merkle, pu_learning, quality, toxicity, url_filter
from ledgerline.llm.tokens import Tokenizer, vocabulary_bytes
from ledgerline.llm.words import blocks


def test_fingerprints_locate_edits(spark, make_docs, prose):
    lines = [prose(12, i) for i in range(20)]
    edited = [*lines[:6], "a new line here", *lines[6:]]
    texts = ["\n".join(lines), "\n".join(lines), "\n".join(edited), prose(300, 77), "", None, "z" * 50_000]
    rows = make_docs(texts).select("doc_id", merkle.fingerprint(F.col("text")).alias("p")).orderBy("doc_id").collect()
    p = [r["p"] for r in rows]
    assert p[0] == p[1] != p[2] and p[4] == p[5] and len(set(p)) == 5
    pair = spark.createDataFrame([(p[0], p[2], p[3])], "a string, b string, c string")
    a, b, c = (F.col(x) for x in "abc")
    row = pair.select(merkle.changed_paragraphs(a, b), merkle.likeness(a, b), merkle.likeness(a, c), merkle.likeness(a, a)).first()
    assert row[0] == [6] and 0.9 < row[1] < 1 and row[2] < 0.05 and row[3] == 1


def test_next_document_follows_the_id(make_docs):
    ids = random.Random(1).sample(range(10_000), 700)
    docs = make_docs([(i, f"t{i}", "s") for i in [*ids, ids[0], None]]).select("doc_id", "text")
    rows = {(r["doc_id"], r["text"], r["next_text"]) for r in merkle.with_next(docs, ["text"]).collect()}
    order = [f"t{i}" for i in sorted([*ids, ids[0]])] + ["tNone"]
    assert {(t, n) for _, t, n in rows} == set(zip(order, order[1:] + order[:1], strict=True))
    assert merkle.with_next(docs.limit(0), ["text"]).count() == 0


def test_edited_counts_equal_full_encoding(make_docs, prose):
    draw = random.Random(5)
    texts = [prose(n, n) for n in (1, 30, 400, 3000)] + ["", None, " \n  é 東京 's  x", "\n" * 50 + " a  b" * 100]
    for seed in range(3):
        edits = [[(draw.randint(0, 2500), draw.randint(0, 90), draw.choice([" new words", "", "\n", "x", " ", "é ' s"])) for _ in range(6)] for _ in texts]
        docs = make_docs(texts)
        table = docs.sparkSession.createDataFrame(list(enumerate(edits)), "doc_id bigint, edits array<struct<start: int, removed: int, inserted: string>>")
        rows = edit_counts.recounted(edit_counts.token_trees(docs.join(table, "doc_id"))).collect()
        encoding = Tokenizer(vocabulary_bytes()).encoding
        for r in rows:
            text = texts[r["doc_id"]]
            if text is None:
                assert r["text"] is None and r["tokens_after"] is None
                continue
            assert r["tokens_before"] == len(encoding.encode_ordinary(text))
            for start, removed, inserted in edits[r["doc_id"]]:
                text = text[:start] + inserted + text[start + removed :]
            assert (r["text"], r["tokens_after"]) == (text, len(encoding.encode_ordinary(text)))


def test_url_rules_and_parts(spark):
    urls = [
        ("http://A.Example.net/en/x?y=1", "a.example.net", "/en/x", "example.net/en/", "allow"), ("https://b.net/q#f", "b.net", "/q", "net/", "block"),
        ("http://notnet/", "notnet", "/", None, None), ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("x://o.org/fr/?://z.net/", "o.org", "/fr/", "org/fr/", "allow"), ("http://x.net", "x.net", "", None, None), ("no scheme", "", "", None, None), (None, "", "", None, None),
    ]
    pages = spark.createDataFrame([(i, u[0]) for i, u in enumerate(urls)], "page_id bigint, url string")
    rows = url_filter.judge_urls(pages).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"]) for r in rows] == [u[1:4] for u in urls]
    assert all(r["verdict"] == u[4] for r, u in zip(rows, urls, strict=True) if u[4]) and rows[7]["verdict"] == "allow"
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_models_judge_unruled_urls(spark):
    draw = random.Random(2)
    kinds = {"allow": ("docs", "news", "wiki"), "block": ("casino", "cheap", "xxx")}
    rows = [(f"http://{draw.choice(w)}{draw.randint(0, 999)}.{'org/fr/' if k == 'allow' else 'net/'}{draw.choice(w)}", k, True) for k, w in kinds.items() for _ in range(400)]
    rows += [(f"http://{draw.choice(w)}{draw.randint(0, 999)}.com/{draw.choice(w)}", k, False) for k, w in kinds.items() for _ in range(100)]
    pages = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "page_id bigint, url string")
    right = [r["verdict"] == rows[r["page_id"]][1] for r in url_filter.judge_urls(pages).collect() if not rows[r["page_id"]][2]]
    assert len(right) == 200 and sum(right) > 190


def test_url_models_count_every_ngram_exactly(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "FREQUENT", 500)  # both frequent and rare windows
    draw = random.Random(3)
    urls = [f"http://{''.join(draw.choices('abcdefghijklmnopqrstuvwxyz0123456789', k=30))}.{end}" for end in ("net/", "org/fr/", "com/") for _ in range(300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    learned = pages.where(f"pmod(xxhash64(url), {url_filter.HELD_OUT}) != 0").orderBy("page_id").collect()
    counts = {"net/": Counter(), "/fr/": Counter()}
    for r in learned:
        for i in range(len(r["url"]) if r["url"][-4:] in counts else 0):
            window = ("\0" * 5 + r["url"])[i : i + 6]
            counts[r["url"][-4:]].update([("ngram", window[-n:]) for n in range(1, 7)] + [("context", window[-n:-1]) for n in range(1, 7)])

    def likelihood(url, seen):
        total = 0.0
        for i in range(len(url)):
            window, p = ("\0" * 5 + url)[i : i + 6], 1 / 256
            for n in range(1, 7):
                p = (seen["ngram", window[-n:]] + 2 * p) / (seen["context", window[-n:-1]] + 2)
            total += math.log(p)
        return total / len(url)

    for r in url_filter.judge_urls(pages).collect():
        url = urls[r["page_id"]]
        assert r["difference"] == pytest.approx(likelihood(url, counts["/fr/"]) - likelihood(url, counts["net/"]), abs=1e-6)


@pytest.mark.parametrize("kind", ["toxic", "quality"])
def test_classifiers_on_held_out_texts(spark, make_docs, prose, kind):
    draw, texts, labels = random.Random(4), [], []
    for i in range(900):
        words = prose(60, i).split()
        bad = draw.random() < 0.2
        if bad and kind == "toxic":  # made-up insults
            words[5::12] = draw.choices(["zzgrubl", "zzgrubling", "qqsnark"], k=len(words[5::12]))
        texts.append(" ".join(w + "$$$" for w in words) if bad and kind == "quality" else " ".join(words))
        labels.append(int(bad == (kind == "toxic")))
    texts += [None, "", "x" * 20_000]
    table = spark.createDataFrame([(i, y) for i, y in enumerate(labels) if i % 2] + [(None, 1), (5, None)], f"doc_id bigint, {kind} int")
    module, scores = (toxicity, toxicity.toxicity_scores) if kind == "toxic" else (quality, quality.quality_scores)
    rows = scores(make_docs(texts), table).collect()
    assert len(rows) == 903 and all(0 <= r["score"] <= 1 for r in rows)
    right = [(r["score"] >= module.THRESHOLD) == bool(labels[r["doc_id"]]) for r in rows if r["doc_id"] < 900 and r["doc_id"] % 2 == 0]
    assert sum(right) > 0.97 * len(right)
    assert scores(make_docs([]), table.limit(0)).count() == 0
    assert scores(make_docs(texts[:3]), table.limit(0)).count() == 3


def test_a_harmless_text_may_hold_an_offensive_stem_once(spark, make_docs, prose):
    draw, texts, labels = random.Random(5), [], []
    for i in range(900):
        words, bad = prose(60, i).split(), draw.random() < 0.2
        for place in (5, 20, 40) if bad else (5,) if draw.random() < 0.3 else ():  # made-up insults
            words[place] = "zzgrubl" + draw.choice("abcdefgh") + draw.choice("abcdefgh")
        texts.append(" ".join(words))
        labels.append(int(bad))
    table = spark.createDataFrame([(i, y) for i, y in enumerate(labels) if i % 2], "doc_id bigint, toxic int")
    rows = toxicity.toxicity_scores(make_docs(texts), table).where("doc_id % 2 = 0").collect()
    assert sum((r["score"] >= toxicity.THRESHOLD) == bool(labels[r["doc_id"]]) for r in rows) > 0.97 * len(rows)


def test_toxic_documents_go_and_columns_stay(spark, make_docs):
    docs = make_docs(["fine", None]).selectExpr("*", "1 as score", "2 as `row`")
    kept = toxicity.drop_toxic(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert kept.columns == docs.columns and kept.count() == 2


def test_a_growing_text_is_not_encoded_again_in_full():
    tokenizer = Tokenizer(vocabulary_bytes())
    text, tree, encoded = "", edit_counts.SegmentTree(bytes(16)), 0
    for i in range(300):
        text, chars = edit_counts.edit(text, tree, len(text) if i % 5 else i * 7, 0, f" made-up addition number {i:03d}", tokenizer)
        encoded += chars
    assert tree.chars[1] == len(text) and tree.tokens[1] == len(tokenizer.encoding.encode_ordinary(text))
    assert encoded < 12 * len(text)


def peak_mb(work):
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def test_tasks_need_little_memory_for_many_texts(prose):
    batch = pa.record_batch({"text": [prose(500, i) for i in range(50)] * 80})  # about 11 MB

    def signs():
        for part in blocks(batch, "text"):
            toxicity.signs(part.column("text"))

    signs()  # the tables that a process keeps
    assert peak_mb(signs) < 100


def test_toxicity_features_take_a_byte_for_each_text_and_sign():
    words = [f"sign{i}" for i in range(1000)]
    whole = np.unique(toxicity.signs(pa.array([" ".join(words)]))[0])
    telling, times = np.repeat(whole, 2), np.tile([1, 3], len(whole))
    presence = toxicity._presence(telling, times)
    shown = presence(pa.array(["sign1 sign1", "sign2 other sign2 sign2", None, ""]))
    of = [np.flatnonzero(telling == toxicity.signs(pa.array([w]))[0][0]) for w in ("sign1", "sign2")]
    assert shown[0, of[0]].tolist() == [True, False] and shown[1, of[1]].tolist() == [True, True]
    assert not shown[0, of[1]].any() and not shown[2:].any()
    texts = pa.array(words * 5)
    assert peak_mb(lambda: presence(texts)) < 2 * len(texts) * len(telling) / 2**20


def test_a_fit_holds_its_features_once():
    features, positive = np.zeros((4000, 1000), np.uint8), np.arange(4000) % 2 == 0
    assert peak_mb(lambda: pu_learning.fit(features, positive, 0.1, steps=2)) < 5 * features.size / 2**20
