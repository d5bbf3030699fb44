"""Phrases, near-duplicate components and lexical search against plain Python."""

import re
from collections import Counter
from itertools import pairwise
from math import floor, log

import pytest

from ledgerline.llm import lexical_search, tensored_minhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return set(pairwise(words)) or {tuple(words)} - {()}


def components(rows):
    """Least id that links lead to, by comparing all pairs until nothing changes."""
    sets = [(i, shingle_set(t)) for i, t in rows]
    lead = [i for i, _ in sets]
    changed = True
    while changed:
        changed = False
        for a in range(len(sets)):
            for b in range(a):
                x, y = sets[a][1], sets[b][1]
                if x and y and 100 * len(x & y) >= 80 * len(x | y) and lead[a] != lead[b]:
                    lead[a] = lead[b] = min(lead[a], lead[b])
                    changed = True
    return {i: (len(s), c, c == i) for (i, s), c in zip(sets, lead, strict=True)}


def edited(text, at, word="changed"):
    words = text.split()
    words[at] = word
    return " ".join(words)


@pytest.mark.parametrize("chunk", [None, 3])
def test_components_equal_comparing_all_pairs(make_docs, prose, monkeypatch, chunk):
    if chunk:  # buckets and groups are cut, and their chunks meet in several tasks
        monkeypatch.setattr(tensored_minhash, "BUCKET_SETS", chunk)
        monkeypatch.setattr(tensored_minhash, "GROUP_SHINGLES", 150)
    base, chain = prose(60, 1), [prose(40, 2)]
    for at in range(3, 35, 4):  # each like the one before, the last unlike the first
        chain.append(edited(chain[-1], at))
    texts = [base, base.upper(), "  " + base.replace(" ", "\n"), *[edited(base, i) for i in range(0, 50, 5)], *chain]
    texts += ["", None, " \t", "Word", "word", "two words", "word", prose(60, 3), "a b " * 5000, "b a " * 4000, "é è", "É è"]
    got = {r["doc_id"]: tuple(r)[1:] for r in tensored_minhash.duplicate_components(make_docs(texts)).collect()}
    assert got == components(list(enumerate(texts)))


def test_components_of_odd_tables(spark, make_docs):
    docs = make_docs([(None, "a b c", "s"), (7, "a b c", "s"), (7, "other text", "s"), (7, "a b c", "s"), (None, "x y", "s")])
    rows = sorted(map(tuple, tensored_minhash.duplicate_components(docs.selectExpr("*", "1 as set_id")).collect()), key=str)
    assert rows == sorted([(None, 2, 7, False), (7, 2, 7, True), (7, 1, 7, True), (7, 2, 7, True), (None, 1, None, True)], key=str)
    assert tensored_minhash.duplicate_components(docs.limit(0)).count() == 0


def best_phrases(rows, least, reported):
    counts, words = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts.setdefault(lang, Counter()).update(tuple(found[i : i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    result = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i : i + k]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i, p.decode(), -a, lo, r, words[lang], -s) for i, (s, a, p, lo, r) in enumerate(sorted(scored)[:reported], 1)]
    return sorted(result)


def ranked(docs, items, found):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [(i, c) for i, t in docs if (c := Counter(term.findall((t or "").translate(LOWER))))]
    n_docs, total = len(held), sum(c.total() for _, c in held)
    df, result = Counter(t for _, c in held for t in c), []
    for item, text in set(items):
        wanted = Counter(term.findall((text or "").translate(LOWER)))
        scores = []
        for i, c in held:
            m = 25 + 75 * c.total() * n_docs // total
            score = sum(n * floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, n in wanted.items())
            scores.append((-score, i))
        result += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:found], 1)]
    return sorted(result, key=str)


def test_search_equals_scoring_every_document(spark, make_docs, prose, monkeypatch):
    monkeypatch.setattr(lexical_search, "BUCKET_DOCS", 2)
    words = prose(40, 5).split()
    texts = [" ".join(words[(i * j + j * j) % (11 + i % 29)] for j in range(5 + i * 7 % 50)) for i in range(80)]
    texts += [texts[3], texts[3], None, "", "...", " ".join(words) * 200, words[7].upper()]
    items = [("a", texts[5]), ("b", " ".join(words[:6] * 2)), ("b", words[0]), ("a", texts[5]), ("none", "unknown"), ("null", None), ("empty", ""), (None, texts[9])]
    queries = spark.createDataFrame(items, "item_id string, text string")
    expected = ranked(list(enumerate(texts)), items, 10)
    for size in (lexical_search.QUERY_BYTES, 200):  # the second takes several passes
        monkeypatch.setattr(lexical_search, "QUERY_BYTES", size)
        assert sorted(map(tuple, lexical_search.search(make_docs(texts), queries).collect()), key=str) == expected
    assert lexical_search.search(make_docs(texts), queries.limit(0)).count() == 0
    assert lexical_search.search(make_docs(texts).limit(0), queries).count() == 0
