"""Page languages against plain Python."""

import collections
import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from alertwise.llm.language import GRAM_CLASSES, gram_classes, learn_languages, page_languages, score_pages

PAGES = "page_id long, url string, html string"


def test_evidence_equals_plain_python(spark):
    # Made-up words that stand for three languages.
    rng = random.Random(5)
    words = {"en": ["house", "garden", "king", "the"], "de": ["haus", "garten", "koenig", "das"], "fr": ["maison", "jardin", "roi", "le"]}
    text = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    docs = spark.createDataFrame([(text(lang, 50), lang) for lang in words for _ in range(5)], "text string, lang string")
    pages = []
    for i in range(60):
        lang, declared = rng.choice(list(words)), rng.choice(["en", "de", "fr", "", "xx"])
        visible = text(lang, rng.choice([0, 1, 2, 30]))
        pages.append((i, f"h{rng.randrange(6)}.{rng.choice(['de', 'fr', 'com'])}", declared, visible))
    pages.append((60, "h0.com", "de", text("fr", 200_000)))
    table = spark.createDataFrame([(i, f"https://{host}/", f'<html lang="{d}">{t}') for i, host, d, t in pages], PAGES)
    found = {r.page_id: r for r in page_languages(table, docs).collect()}

    langs, weights = learn_languages(docs)
    scores = {i: [sum(float(weights[k, g]) * n for g, n in collections.Counter(gram_classes(f" {t}").tolist()).items())
                  for k in range(len(langs))] for i, _, _, t in pages}
    best = {i: langs[s.index(max(s))] if max(s) < 0 else None for i, s in scores.items()}
    for i, host, declared, _ in pages:
        others = [(h, d, best[j]) for j, h, d, _ in pages if j != i]
        count = lambda keep: [sum(lang == name for h, d, lang in others if keep(h, d)) for name in langs]
        overall = count(lambda h, d: True)
        prior = [(n + 1) / (sum(overall) + len(langs)) for n in overall]
        for part in (count(lambda h, d: h.split(".")[1] == host.split(".")[1]), count(lambda h, d: h == host)):
            prior = [(n + 10 * p) / (sum(part) + 10) for n, p in zip(part, prior)]
        markup = count(lambda h, d: d == declared)
        total = [math.log(p) + (math.log((m + 0.5) / (n + 1)) if declared else 0) + 0.2 * s
                 for p, m, n, s in zip(prior, markup, overall, scores[i])]
        odds = sum(math.exp(x - max(total)) for x in total)
        assert (found[i].text_lang, found[i].lang) == (best[i], langs[total.index(max(total))])
        assert found[i].confidence == pytest.approx(1 / odds, rel=1e-3)


def test_memory_of_scoring_does_not_grow_with_the_batch():
    batch = pa.RecordBatch.from_pydict({"page_id": range(1000), "visible": [f"page {i} of a made-up site" for i in range(1000)]})
    weights = np.full((3, GRAM_CLASSES), -1.0, np.float32)
    tracemalloc.start()
    scored = list(score_pages(iter([batch]), weights))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scored[0].num_rows == 1000 and peak < 20e6  # the counts of all pages together take 250 MB
    assert scored[0]["text_scores"][7].as_py() == [-float(len(gram_classes("page 7 of a made-up site")))] * 3
