"""The jobs over whole tables, compared with plain Python on small made-up rows."""

import hashlib
import re
from collections import defaultdict
from zlib import crc32

import pytest

from ledgerline.llm import decontaminate, histogram_sort, merkle, quality, toxicity

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def texts(prose):
    """Made-up texts by doc_id, odd ones among them."""
    found = {i * 3: prose(5 + i * 7 % 90, i) for i in range(120)}
    copies = {1000 + i: "the same text again and again" for i in range(40)}
    return found | copies | {2000: None, 2001: "", 2002: " \n ", 2003: "é 東京 😀 " * 30, 2004: prose(9000, 5)}


@pytest.fixture
def folder(spark, make_docs, texts, workdir):
    make_docs([(i, t, "s") for i, t in texts.items()]).write.parquet(f"{workdir}/documents.parquet")
    items = [("b1", texts[30]), ("b2", texts[2004][500:900]), ("b10", "text again"), ("b3", "never found here"), ("b4", None), ("b5", "...")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    labels = [(i, i % 2, int(i % 7 == 0)) for i in texts if i % 5]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    return workdir


def test_shards_list_what_they_store(spark, folder, texts):
    rows = histogram_sort.sharded_documents(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    slots = defaultdict(list)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 1, crc32(data), "bytes", None)
        slots[r["shard"]].append(r["slot"])
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_fingerprints_of_edited_texts(spark, folder, texts):
    rows = {r["doc_id"]: r for r in merkle.edited_documents(spark, folder).collect()}
    ids = sorted(texts)
    assert sorted(rows) == ids
    for i, following in zip(ids, ids[1:] + ids[:1], strict=True):
        text, other = texts[i] or "", texts[following] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + other[:quarter]
        assert (rows[i]["n_chars"], rows[i]["edited_sha256"]) == (len(text), sha(edited))
        assert (rows[i]["fingerprint"] == rows[i]["edited_fingerprint"]) == (text == edited)
        assert (rows[i]["near_next"] == 1) == (text == other)
    by_text = {(texts[i] or "", r["fingerprint"]) for i, r in rows.items()}
    assert len(by_text) == len({t for t, _ in by_text}) == len({p for _, p in by_text})


def test_contaminated_words_and_items(spark, folder, texts):
    def words(text):
        return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    items = {r["item_id"]: words(r["text"]) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    windows = defaultdict(set)
    for item, held in items.items():
        for k in range(max(1, len(held) - 9) if held else 0):
            windows[tuple(held[k : k + 10])].add(item)
    contaminated = 0
    for r in decontaminate.contaminated_documents(spark, folder).collect():
        own, hit, found = words(texts[r["doc_id"]]), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if names := windows.get(tuple(own[k : k + size])):
                    hit |= set(range(k, k + size))
                    found |= names
        assert (r["n_words"], r["n_hit"], r["n_items"]) == (len(own), len(hit), len(found))
        assert (r["items_sha256"], r["contaminated"]) == (sha(",".join(sorted(found))), bool(hit))
        contaminated += bool(hit)
    assert contaminated == 42


@pytest.mark.parametrize(("job", "folds", "held_out", "threshold"), [(toxicity.document_toxicity, 4, 2, 0.3), (quality.document_quality, 3, 1, 0.5)])
def test_scores_of_whole_tables(spark, folder, texts, job, folds, held_out, threshold):
    rows = job(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        assert r["held_out"] == (crc32(str(r["doc_id"]).encode()) % folds == held_out)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= threshold)


def test_a_rare_insult_is_learned(spark, make_docs, prose):
    # Made-up insults: 16 of 1200 toxic texts hold one that no harmless text does.
    rows = [prose(9, i) + (" qqsnark" if i < 16 else " zzgrubl" if i < 1200 else "") + " ordinary" for i in range(9000)]
    labels = spark.createDataFrame([(i, int(i < 1200)) for i in range(9000)], "doc_id bigint, toxic int")
    docs = make_docs([*rows, "you qqsnark", "an ordinary text"])
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(docs, labels).where("doc_id >= 9000").collect()}
    assert scores[9000] >= toxicity.THRESHOLD > scores[9001]
