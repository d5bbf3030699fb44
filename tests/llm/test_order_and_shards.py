import os
from collections import defaultdict
from glob import glob

import numpy as np
import pytest

from ledgerline.llm import histogram_sort, mixture, training_order
from ledgerline.llm.tokens import Tokenizer, vocabulary_bytes
from ledgerline.llm.training_order import check_shards, permute, placed_sequences, stride, write_shards


@pytest.mark.parametrize("count", [1, 2, 3, 100, 1025])
def test_permutation_is_one_to_one_and_keyed(count):
    slots = permute(np.arange(count), count, key=5)
    assert sorted(slots) == list(range(count))
    assert count < 100 or (slots != permute(np.arange(count), count, key=6)).any()


def test_shards_give_every_text_back(spark, make_docs, prose, workdir):
    texts = [prose(n, n) for n in (1, 40, 300)] + ["", None, "  two  spaces \n\n über 東京\u00a0x 's ", "y" * 5000, "a\u3000 b"]
    sequences = placed_sequences(make_docs(texts), key=1, length=64, per_shard=8)
    index = sequences.collect()
    assert sorted(r["slot"] for r in index) == list(range(len(index)))
    write_shards(sequences, f"{workdir}/shards", 64)
    encoding = Tokenizer(vocabulary_bytes()).encoding
    found = defaultdict(list)
    for r in sorted(index, key=lambda r: (r["doc_id"], r["piece"])):
        (path,) = glob(f"{workdir}/shards/shard={r['shard']}/part-*")
        with open(path, "rb") as file:
            file.seek(r["record"] * stride(64))
            found[r["doc_id"]] += np.frombuffer(file.read(2 * 64), np.uint16)[: len(r["tokens"]) // 2].tolist()
    assert {i: encoding.encode_ordinary(t) + [50256] for i, t in enumerate(texts) if t is not None} == found
    assert sum(os.path.getsize(p) for p in glob(f"{workdir}/shards/*/part-*")) == len(index) * stride(64)
    assert placed_sequences(make_docs([])).count() == 0


def test_document_sequences_are_written_as_shards(spark, make_docs, prose, workdir, monkeypatch):
    make_docs([prose(n, n) for n in (3, 900, 40)] + ["", None]).write.parquet(f"{workdir}/documents.parquet")
    monkeypatch.setattr(training_order, "scratch_dir", lambda spark, name: f"{workdir}/{name}", raising=False)
    rows = training_order.document_sequences(spark, workdir).collect()
    (path,) = glob(f"{workdir}/shards/shard=0/part-*")
    with open(path, "rb") as file:
        records = [file.read(stride()) for _ in rows]
        assert not file.read()
    assert len(rows) > 4 and all(records[r["record"]] == bytes(r["tokens"]).ljust(1024, b"\0") + b"\n" for r in rows)


def test_shards_that_lack_sequences_are_refused(spark, make_docs, prose, workdir):
    docs = make_docs([prose(300, 1), prose(200, 2)])
    sequences = placed_sequences(docs, key=1, length=64, per_shard=8)
    write_shards(sequences, f"{workdir}/shards", 64)
    check_shards(sequences, f"{workdir}/shards", 64)
    with pytest.raises(RuntimeError):
        check_shards(placed_sequences(docs.union(docs.limit(1)), key=1, length=64, per_shard=8), f"{workdir}/shards", 64)
    write_shards(sequences.limit(0), f"{workdir}/none", 64)
    check_shards(sequences.limit(0), f"{workdir}/none", 64)


def test_shards_have_near_equal_bytes_and_gapless_slots(make_docs, prose):
    rows = [(i, prose(20 + i % 9, i), "s") for i in range(1500)] + [(5000 + i, "the same text " * 10, "s") for i in range(900)] + [(1, None, "s"), (2, "", "s")]
    docs = make_docs(rows).selectExpr("*", "7 as key", "8 as slot", "9 as `range`")
    found = histogram_sort.shard_documents(docs, shards=4).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in found:
        sizes[r["shard"]] += len(r["text"] or "") + 1
        slots[r["shard"]].append(r["slot"])
    mean = sum(sizes.values()) / 4
    assert len(found) == len(rows) and all(abs(s - mean) <= 0.011 * mean + 200 for s in sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert histogram_sort.shard_documents(docs.limit(0)).count() == 0
    assert {r["shard"] for r in histogram_sort.shard_documents(docs.limit(1)).collect()} <= set(range(16))


def test_mix_meets_each_target_exactly(make_docs, prose):
    rows = [(i, prose(10 + i % 7, i), "big") for i in range(600)] + [(1000 + i, prose(30, i), s) for i in range(10) for s in ("a", "b", None)]
    rows += [(2000, None, "a"), (2001, "", "empty")]
    docs = make_docs(rows)
    counts = mixture.mixture_counts(docs).collect()
    source = {(i, s if i >= 1000 else "big") for i, _, s in rows}
    assert len(counts) == len(rows) == len(source)
    taken, target = defaultdict(int), {}
    for r in counts:
        assert r["taken"] <= 3 * r["size"]
        taken[r["source_size"], r["target"]] += r["taken"]
        target[r["source_size"], r["target"]] = r["target"]
    small = [t for (size, _), t in target.items() if size == 300]
    assert sum(small) <= 3 * 900 and sum(r["size"] for r in counts) == pytest.approx(sum(t * (3 if t == 900 else 1) for t in target.values()), abs=2)
    assert all(abs(taken[k] - target[k] * (3 if k[0] == 300 else 1)) <= 3 for k in taken)
    assert sorted(map(tuple, mixture.mixture_counts(docs.repartition(7)).collect())) == sorted(map(tuple, counts))
    whole = mixture.mix_documents(docs)
    assert whole.columns == docs.columns and whole.where("source = 'a' and text is not null").count() == 30
    assert mixture.mix_documents(docs.limit(0)).count() == 0


def plain_targets(sizes, weights=(5, 2, 1)):
    """Targets by a loop: sources above three times their size stop there, and the others share the rest."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full = set()
    while True:
        level = (sum(sizes.values()) - sum(3 * sizes[s] for s in full)) / max(sum(w for s, w in weight.items() if s not in full), 1)
        above = {s for s in sizes if s not in full and level * weight[s] > 3 * sizes[s]}
        if not above:
            return {s: 3 * sizes[s] if s in full else level * weight[s] for s in sizes}
        full |= above


def test_mix_holds_the_words_it_reports(make_docs, prose):
    # A few very long texts stand among short ones, so that cuts fall on them.
    rows = [(i, prose(4000 if i % 12 == 0 else 5 + i % 40, i), ("a", "b", "c", "d", None)[i % 5 if i < 400 else 0]) for i in range(900)]
    docs = make_docs([*rows, (900, "", "a"), (901, None, "b")])
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    want = plain_targets(sizes)
    source = {i: s for i, _, s in rows}
    reported, held = defaultdict(int), defaultdict(int)
    for r in mixture.mixture_counts(docs).where("size > 0").collect():
        assert r["target"] == pytest.approx(want[source[r["doc_id"]]]) and r["taken"] % r["size"] == 0
        reported[r["doc_id"]] += r["taken"]
    for r in mixture.mix_documents(docs).where("text <> ''").collect():
        held[r["doc_id"]] += len(r["text"].split())
    assert held == {i: n for i, n in reported.items() if n}
    for s, target in want.items():  # whole documents miss a target by half of the longest at most
        assert abs(sum(n for i, n in held.items() if source[i] == s) - target) <= (100 if s == "a" else 2000), s
