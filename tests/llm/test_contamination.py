"""Benchmark passages in documents against a plain Python search; all texts are made up for the test."""

import re

from alertwise.llm.contamination import benchmark_passages

DOCS = "doc_id long, text string, k1 string, words string, window int, n int, found string"
ITEMS = "item_id long, text string, words string, start int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def run_of(first, last):
    return " ".join(f"w{i}" for i in range(first, last))


ITEM_TEXTS = [(1, run_of(0, 30)), (2, run_of(0, 30)), (3, "Única, frase"), (4, "solo"), (5, None), (6, " ?! "),
              (None, run_of(100, 112)), (7, run_of(1000, 1200)), (8, "na " * 12), (9, run_of(20, 29))]
DOC_TEXTS = [None, "", "...", "clean text of no item at all", run_of(0, 30).upper(), run_of(0, 9), run_of(0, 10),
             "x " + run_of(5, 16) + " y " + run_of(20, 30), "ÚNICA frase", "única frase", "SOLO", run_of(95, 111),
             run_of(900, 5000), "na " * 11, "na " * 300, run_of(1055, 1075), run_of(0, 9) + " gap " + run_of(9, 18)]


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(text, window=10):
    found, hit, items = words(text), set(), set()
    for item_id, item in ITEM_TEXTS:
        whole = words(item)
        size = min(window, len(whole))
        for i in range(len(whole) - size + 1 if whole else 0):
            for at in range(len(found) - size + 1):
                if found[at:at + size] == whole[i:i + size]:
                    hit.update(range(at, at + size))
                    items |= {str(item_id)} - {"None"}
    return len(found), hit, items


def test_every_passage_is_found(spark):
    rows = [(i, text, "a", "b", 1, 2, "c") for i, text in enumerate(DOC_TEXTS)]
    rows += [rows[4], (None, DOC_TEXTS[4], *rows[0][2:]), (4, "another text under a used id", *rows[0][2:])]
    items = spark.createDataFrame([(*r, "a", 0) for r in ITEM_TEXTS], ITEMS)
    found = benchmark_passages(spark.createDataFrame(rows, DOCS).repartition(3), items).collect()
    digest = lambda doc_id, n, hit, ids: (str(doc_id), n, tuple(sorted(hit)), tuple(sorted(ids)))
    assert sorted(digest(r.doc_id, r.n_words, {w for p in r.passages for w in range(p.start, p.start + p.length)},
                         {i for p in r.passages for i in p.item_ids}) for r in found) == sorted(
        digest(r[0], *expected(r[1])) for r in rows)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), spark.createDataFrame([], ITEMS)
    assert benchmark_passages(docs, items).first().passages == []
    assert benchmark_passages(docs.limit(0), spark.createDataFrame([(1, "a b", "", 0)], ITEMS)).count() == 0
