import re

from ledgerline.llm import decontaminate
from ledgerline.llm.decontaminate import benchmark_matches, remove_contaminated


def words_of(text):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        item = words_of(item)
        n = min(window, len(item))
        for i in range(len(item) - n + 1) if n else ():
            for k in range(len(words) - n + 1):
                if words[k : k + n] == item[i : i + n]:
                    hit |= set(range(k, k + n))
                    found.add(name)
    return len(words), len(hit), found


def test_matches_equal_brute_force(spark, make_docs, prose, monkeypatch):
    items = [(1, prose(30, 1)), (2, prose(12, 2)), (3, "Short ITEM é"), (4, ""), (5, None), (6, prose(30, 1)[:90])]
    cut = prose(30, 1).split()
    texts = [
        prose(50, 9), "intro " + prose(30, 1) + " end", " ".join(cut[:9]), " ".join(cut[3:14]), "a short item é b",
        prose(12, 2).upper() * 2, "", None, "x" * 100_000, " ".join([*cut[:12], "gap", *cut[12:]]), prose(12, 2) + "; " + prose(30, 1), "short item",
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    expected = [brute(t, items) for t in texts]
    for block in (decontaminate.BENCHMARK_BYTES, 100):  # the second takes several passes
        monkeypatch.setattr(decontaminate, "BENCHMARK_BYTES", block)
        rows = sorted(benchmark_matches(make_docs(texts), benchmark).collect(), key=lambda r: r["id"])
        assert [(r["n_words"], r["n_hit"], {int(m["item"]) for m in r["matches"]}) for r in rows] == expected


def test_longest_match_and_its_place(spark, make_docs, prose):
    benchmark = spark.createDataFrame([(1, prose(40, 1))], "item_id bigint, text string")
    text = "one two " + " ".join(prose(40, 1).split()[5:30]) + " three"
    (row,) = benchmark_matches(make_docs([text]), benchmark).collect()
    assert [tuple(m) for m in row["matches"]] == [("1", 2, 25)]


def test_removal_keeps_all_columns_and_clean_rows(spark, make_docs, prose):
    benchmark = spark.createDataFrame([(1, prose(40, 1))], "item_id bigint, text string")
    docs = make_docs([prose(40, 1), prose(40, 2), None]).selectExpr("*", "'x' as matches", "1 as id", "2 as n_hit")
    kept = remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2]
    assert remove_contaminated(docs, benchmark.limit(0)).count() == 3
    assert remove_contaminated(docs.limit(0), benchmark).count() == 0


def test_repetitive_texts(spark, make_docs):
    items = [(1, "a " * 600), (2, "b a " * 20)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    texts = ["a " * 3000, "a " * 9, "a b " * 300, "b " * 50]
    rows = sorted(benchmark_matches(make_docs(texts), benchmark).collect(), key=lambda r: r["id"])
    assert [(r["n_words"], r["n_hit"], {int(m["item"]) for m in r["matches"]}) for r in rows] == [brute(t, items) for t in texts]
