"""Rankings against scoring every document in plain Python; all texts are made up for the test."""

import collections
import math
import random
import re

import pytest

from alertwise.llm import retrieval
from alertwise.llm.retrieval import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def expected(docs, items, count):
    held = [(doc_id, collections.Counter(terms(text))) for doc_id, text in docs]
    sizes = [sum(c.values()) for _, c in held if c]
    df = collections.Counter(t for _, c in held for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * len(sizes) + 2) / (2 * df[t] + 1)))
    for item_id, text in items:
        scored = []
        for doc_id, c in held:
            norm = 75 + 25 * sum(c.values()) * len(sizes) // max(sum(sizes), 1)
            score = sum(weight(t) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * norm)) for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        yield from ((item_id, rank, None if null else doc_id, -score)
                    for rank, (score, null, doc_id) in enumerate(sorted(scored)[:count], 1))


@pytest.fixture
def rows():
    rng = random.Random(5)
    text = lambda n: " ".join(f"Wé{int(rng.paretovariate(0.7)) % 300}" for _ in range(n))
    docs = [(i, text(rng.choice([0, 1, 5, 40, 400]))) for i in range(300)]
    docs += [(1000 + i, docs[7][1] + " same words here") for i in range(60)]  # equal scores
    docs += [(400, None), (401, ""), (None, text(30)), docs[3], docs[3], (402, text(20000))]
    items = [(i, text(12)) for i in range(12)] + [(50, None), (51, "?"), (52, "unheard-of"), (53, "SAME same words"), (0, "wé1 Wé1")]
    return docs, items


@pytest.mark.parametrize("small", [False, True])
def test_rankings_equal_plain_python(spark, rows, monkeypatch, small):
    if small:  # several indexes in a task, and several blocks of items
        monkeypatch.setattr(retrieval, "DOCUMENTS_PER_INDEX", 50)
        monkeypatch.setattr(retrieval, "BLOCK_BYTES", 300)
    docs, items = rows
    docs_table = spark.createDataFrame([(*d, 1, 2.0) for d in docs], "doc_id long, text string, n int, score double").repartition(3)
    found = ranked_documents(docs_table, spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, query int"))
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted(map(key, map(tuple, found.collect()))) == sorted(map(key, expected(docs, items, 20)))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_documents(docs, items.limit(0)).count() == 0
