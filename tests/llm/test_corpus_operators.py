"""Corpus operators against plain Python, on small made-up rows with nulls, copies, ties and clashing columns."""

import collections
import hashlib
import itertools
import json
import re
import unicodedata
from pathlib import Path
from random import Random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from alertwise.functions.lineage import work_path
from alertwise.llm.bpe import BytePairEncoder, default_tokenizer, encode_texts
from alertwise.llm.components import components
from alertwise.llm.exact import exact_duplicates
from alertwise.llm.language import page_languages
from alertwise.llm.lines import drop_shared_lines
from alertwise.llm.minhash import near_duplicates
from alertwise.llm.mixing import mix_sources
from alertwise.llm.quality import quality_verdicts
from alertwise.llm.sharding import shard_documents
from alertwise.llm.warc import read_records, split_members, write_archives
from alertwise.llm.wrappers import extract_main_text

# Extra columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, kept boolean, id string, n int"
PAGES = "page_id long, url string, html string, digest string, text string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(n, seed=0):
    return " ".join(f"w{(i * 7919 + seed * 104729) % 100003}" for i in range(n))


def texts():
    base = words(200, 1)
    near = [base.replace(f" w{(i * 7919 + 104729) % 100003} ", " changed ", 1) for i in (20, 60, 100)]
    return [None, "", "  \n ", "one", "one", "One two", base, base + " ", base, *near, words(20000, 3),
            "same line\n" + words(30, 4), "same line\nSAME LINE \n" + words(30, 5), "a b c d e " * 10,
            "é 日本 'll <|endoftext|> ΣΑΣ\x1c x", *[f"shared\n{words(40, 10 + i)}" for i in range(12)]]


@pytest.fixture(scope="module")
def rows():
    names = ["b", "a", None, "ü", ""]
    return [(i, t, [None, "en"][i % 2], names[i % 5], None, 1, True, "x", 0) for i, t in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    return {r[0]: r for r in df.collect()}


@pytest.mark.parametrize("job", [exact_duplicates, drop_shared_lines, quality_verdicts, mix_sources, shard_documents,
                                 near_duplicates, encode_texts])
def test_empty_table_and_repeated_rows(spark, rows, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = [*rows[:8], rows[6], rows[6], (None, "no id here", None, None, None, None, None, None, None)]
    assert job(spark.createDataFrame(odd, SCHEMA)).count() == len(odd)


@pytest.mark.parametrize("digest", [None, "weak"])
def test_exact_duplicates(docs, rows, digest):
    from pyspark.sql import functions as F
    groups = collections.defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    # A digest with two values makes different texts share one, so only the comparison of texts tells them apart.
    weak = {"digest": lambda text: (F.char_length(text) % 2).cast("string")} if digest else {}
    found = by_id(exact_duplicates(docs, **weak))
    for members in groups.values():
        for _, i in members:
            assert (found[i].keep_id, found[i].group_size) == (min(members)[1], len(members))
            assert found[i].kept == (i == min(members)[1])


def test_shared_lines(docs, rows):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    count = collections.Counter(k for r in rows for k in {key(line) for line in (r[1] or "").split("\n")})
    found = by_id(drop_shared_lines(docs))
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or count[key(line)] < 10]
        assert (found[i].n_lines, found[i].n_dropped, found[i].text) == (
            len(lines), len(lines) - len(kept), "\n".join(kept))
    assert sum(r.n_dropped for r in found.values()) == 12


def test_quality_statistics_and_outliers(spark, docs, rows):
    found = by_id(quality_verdicts(docs))
    for i, text, *_ in rows:
        w = WORD.findall(text or "")
        windows = collections.Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if windows[tuple(w[k:k + 5])] > 1 for j in range(5)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (
            len(w), sum(map(len, w)), len(repeated))
        assert found[i].base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
    plain = [(i, words(100 + i % 50, i), "en", "s") for i in range(200)]
    symbols = [(1000 + i, words(100, i).replace(" ", " #$% "), "en", "s") for i in range(10)]
    kept = by_id(quality_verdicts(spark.createDataFrame(plain + symbols, "doc_id long, text string, lang string, source string")))
    assert all(kept[i].kept == (i < 1000) for i in kept)


def test_rare_languages_are_judged_by_their_own_usage(spark):
    schema = "doc_id long, text string, lang string, source string"
    short = [(i, words(100 + i % 50, i), f"l{i % 4}", "s") for i in range(120)]
    # Made-up text with few spaces, as in Thai or Chinese.
    long = [(1000 + i, " ".join(f"{w:0>20}" for w in words(100 + i, i).split()), "th", "s") for i in range(10)]
    symbols = [(2000, words(100, 7).replace(" ", " #$% "), "l0", "s")]
    kept = by_id(quality_verdicts(spark.createDataFrame(short + long + symbols, schema)))
    assert all(kept[i].kept == (i < 2000) for i in kept)
    # The same holds where no language has more than a few texts, and for a text that is alone in its language.
    few = by_id(quality_verdicts(spark.createDataFrame(short[:30] + long[:1] + symbols, schema)))
    assert all(few[i].kept == (i < 2000) for i in few)


def test_no_group_size_switches_verdicts(spark):
    # Made-up source whose texts hold more symbols than others of the language do.
    schema = "doc_id long, text string, lang string, source string"
    common = [(i, words(100 + i % 50, i), "en", "big") for i in range(300)]
    rare = [(1000 + i, words(100 + i, i) + " #" * (5 + i % 4), "en", "small") for i in range(51)]

    def distance(size):
        return by_id(quality_verdicts(spark.createDataFrame(common + rare[:size], schema)))[1000].distance

    found = [distance(size) for size in (48, 49, 50, 51)]
    # One text more moves the distance by less than a tenth of the cutoff.
    assert all(abs(a - b) < 3 for a, b in zip(found, found[1:])), found


def test_mix_keeps_repeated_rows_without_words(spark):
    rows = [(1, "", "s"), (1, "", "s"), (None, None, "s"), (None, None, "s"), (2, "two words", "s")]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r.doc_id or 0, r.size, r.taken) for r in found) == [(0, 0, 0)] * 2 + [(1, 0, 0)] * 2 + [(2, 2, 2)]


def test_stages_judge_rows_with_repeated_or_missing_ids(spark):
    schema = "doc_id long, text string, lang string, source string"
    rows = [(i, words(60, i), "en", "s") for i in range(6)] + [(None, words(60, 8), "en", "s"), (None, words(60, 9), "en", "s")]
    twice = spark.createDataFrame(rows + rows + [(3, words(60, 4), "en", "s")], schema)
    for stage in (corpus_pipeline.exact_dedup, corpus_pipeline.near_dedup):
        assert sorted(r.text for r in stage(spark, twice, "").collect()) == sorted(r[1] for r in rows)
    once = spark.createDataFrame(rows, schema)
    for stage in (corpus_pipeline.quality_rules, corpus_pipeline.source_mixture):
        assert {r.text for r in stage(spark, once, "").collect()} == {r[1] for r in rows}


def test_mix_meets_targets_and_repeats(docs, rows):
    first, again = by_id(mix_sources(docs)), by_id(mix_sources(docs))
    assert first == again
    taken = collections.Counter()
    for r in first.values():
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    targets = {r.source: r.target for r in first.values()}
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in first.values()))
    assert all(taken[s] == pytest.approx(t, rel=0.03, abs=5) for s, t in targets.items())


def test_shards_are_even_and_keep_copies_together(docs, rows):
    found = shard_documents(docs, 4).collect()
    places = collections.defaultdict(list)
    for r in found:
        places[r.shard].append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1
    shards = collections.defaultdict(set)
    for r in found:
        shards[rows[r.doc_id][1] or ""].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())


@pytest.mark.parametrize("sizes, apart", [
    ([2] * 2000, 0),  # every text twice
    ([320] * 6 + [1] * 2080, 0),  # six groups of 8 percent of the rows
    ([3] * 800 + [2] * 800, 0),  # no single rows to close gaps with
    ([1500] + [2] * 1250, 1),  # a group larger than any shard
])
def test_groups_that_fit_are_not_cut(spark, sizes, apart):
    texts = [f"text {group}" for group, size in enumerate(sizes) for _ in range(size)]
    found = shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect()
    shards = collections.defaultdict(set)
    for r in found:
        shards[texts[r.doc_id]].add(r.shard)
    assert sorted((r.shard, r.slot) for r in found) == [(s, i) for s in range(8) for i in range(500)]
    assert sum(len(s) > 1 for s in shards.values()) == apart


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, rows, size):
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(len(w) - size + 1, 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = by_id(near_duplicates(docs, size))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), root[i]) for i in sets}


def test_large_group_around_the_limit(spark):
    # Made-up copies of one text with up to 40 words changed each, so that many pairs lie close to the limit on either side.
    base, random = words(300, 1).split(), Random(5)
    texts = {i: list(base) for i in range(250)}
    for i, text in texts.items():
        for k in random.sample(range(300), random.randint(4, 40)):
            text[k] = f"c{i}x{k}"
    sets = {i: {tuple(text[k:k + 2]) for k in range(299)} for i, text in texts.items()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    close = 0
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        similar = 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both)
        close += abs(both / (len(sets[a]) + len(sets[b]) - both) - 0.8) < 0.03
        if similar:
            root[max(find(a), find(b))] = min(find(a), find(b))
    assert close > 1000 and 1 < len(set(map(find, sets))) < 200
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in texts.items()], "doc_id long, text string")
    assert {i: r.component_id for i, r in by_id(near_duplicates(docs, 2)).items()} == {i: find(i) for i in sets}


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([((i * 37) % 101, ((i + 1) * 37) % 101) for i in range(100)], "a long, b long")
    assert {tuple(r) for r in components(chain).collect()} == {(i, 0) for i in range(1, 101)}


def test_encoding_equals_library(docs, rows):
    library = Tokenizer.from_file(default_tokenizer())
    library.no_truncation(), library.no_padding()
    found = by_id(encode_texts(docs))
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (list(found[i].ids), found[i].decoded) == (ids, library.decode(ids, skip_special_tokens=False))
    with open(default_tokenizer(), encoding="utf-8") as f:
        encoder = BytePairEncoder(json.load(f))
    for letter in map(chr, range(0x3000)):
        if unicodedata.category(letter) != "Cn":
            assert encoder.encode(f"A{letter}b") == library.encode(f"A{letter}b", add_special_tokens=False).ids


ARTICLE = ('<html lang="en"><head><title>t</title></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy</div>'
           "<article><h1>Title {0}</h1><p>Text &amp; <b>bo</b>ld\n {0}<p>More</p><div class=comments>First!</div></article>"
           "<footer>imprint</footer></body></html>")


@pytest.fixture(scope="module")
def pages(spark):
    html = [ARTICLE.format(i) for i in range(6)] + [ARTICLE.format(1), ARTICLE.format(1), None, "", "short", "short"]
    urls = ["https://a.example/x", None, "nonsense", "https://b.example/y\r\nz"]
    return spark.createDataFrame([(i, urls[i % 4], h, "d", "t") for i, h in enumerate(html)], PAGES)


def test_archives_round_trip(spark, pages):
    source, target = work_path(spark, "archives"), work_path(spark, "members")
    write_archives(pages, source)
    found = by_id(read_records(split_members(spark, source, target)))
    for i, _, html, *_ in pages.collect():
        payload = (html or "").encode()
        first = 1 if i in (6, 7) else None
        assert (found[i].payload_bytes, found[i].payload_digest, found[i].refers_to) == (
            len(payload), hashlib.sha256(payload).hexdigest(), first)
        assert found[i].record_type == ("revisit" if first else "response")
        assert found[i].payload == (None if first else payload)


def test_main_text(spark, pages):
    found = by_id(extract_main_text(pages))
    assert found[3].text == "Title 3 Text & bold 3 More"
    assert (found[8].text, found[9].text, found[10].text, found[8].n_chars) == ("", "", "short", 0)
    assert extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


def main_texts(spark, html):
    rows = [(i, "https://a.example/", page, "d", "t") for i, page in enumerate(html)]
    return [r.text for r in sorted(extract_main_text(spark.createDataFrame(rows, PAGES)).collect())]


def test_main_text_without_article_element(spark):
    page = "<body><h1>Title {0}</h1><div>" + "long {0} " * 40 + "</div><section><ul><li>Point {0}</ul></section></body>"
    assert main_texts(spark, [page.format(i) for i in range(5)]) == [
        f"Title {i} " + f"long {i} " * 40 + f"Point {i}" for i in range(5)]


def test_topics_named_like_furniture_stay(spark):
    page = ('<article><h2 id="binary-search">Search {0}</h2><section id="related-work">Work {0}</section>'
            '<div class="social-science">Science {0}</div><p class="notice">Mind {0}</p></article>')
    for html in (page, page.replace("article", "div").replace("notice", "text")):
        assert main_texts(spark, [html.format(i) for i in range(4)]) == [
            f"Search {i} Work {i} Science {i} Mind {i}" for i in range(4)]


def test_text_on_every_page_of_a_host_is_dropped(spark):
    # Made-up notices and stories.
    page = "<body><div>We changed our terms of use, please read them.</div><p>Story {0}<p>Order now!</body>"
    assert main_texts(spark, [page.format(i) for i in range(5)]) == [f"Story {i}" for i in range(5)]
    # Near copies of one story share most of their text, which is no template.
    copy = "<body><p>A story told many times over, version {0}<p>Its second part</body>"
    assert main_texts(spark, [copy.format(i) for i in range(5)]) == [
        f"A story told many times over, version {i} Its second part" for i in range(5)]


def test_furniture_inside_an_article_is_dropped(spark):
    # Made-up comments and boxes; the heading that all pages share belongs to the article.
    boxes = ['<div class="comment">No! {0}</div>', '<div class="comments-section">No! {0}</div>',
             '<ol class="comment-list"><li><article class="comment-body">No! {0}</article></ol>',
             '<div class="user-comments">No! {0}</div>', '<section id="comments"><p>No! {0}</section>',
             '<div class="newsletter-signup">Join {0}</div>', '<div class="share-buttons">Share {0}</div>',
             '<div class="related-stories">More {0}</div>']
    for box in boxes:
        page = f'<article><header><h1>Title {{0}}</h1></header><h2>Summary</h2><p>Story {{0}}</p>{box}<p>End</p></article>'
        assert main_texts(spark, [page.format(i) for i in range(4)]) == [f"Title {i} Summary Story {i} End" for i in range(4)], box


def test_code_comments_stay(spark):
    assert main_texts(spark, ['<article><pre>x = 1 <span class="token comment"># one</span></pre></article>']) == ["x = 1 # one"]


def test_page_headers_without_article_element(spark):
    for header in ("<header>Site {0}</header>", '<div class="header">Site {0}</div>', '<div class="site-header">Site {0}</div>'):
        page = f"<body>{header}<section><header>Part {{0}}</header><p>Story {{0}}</section></body>"
        assert main_texts(spark, [page.format(i) for i in range(4)]) == [f"Part {i} Story {i}" for i in range(4)]


def test_article_elsewhere_than_on_other_pages(spark):
    pages = [f"<body><article><p>A{i} long story</article><p>outside {i}</body>" for i in range(4)]
    pages.append("<body><ul><li>list</ul><div><article><p>B story</article></div></body>")
    assert main_texts(spark, pages) == [f"A{i} long story" for i in range(4)] + ["B story"]


def test_page_languages(spark):
    # Made-up sentences that stand for two languages.
    english, german = "the house and the garden of the king ", "das haus und der garten von dem koenig "
    docs = spark.createDataFrame([(english * 5, "en"), (german * 5, "de"), (None, "en"), ("x", None)], "text string, lang string")
    rows = [(i, f"https://{l}.example.{l}/", f"<html lang={l}><body>{t}") for i, (l, t) in enumerate([("en", english), ("de", german)] * 10)]
    rows += [(50, "https://de.example.de/", ""), (51, None, None)]
    found = by_id(page_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), docs))
    assert all(found[i].lang == ("en", "de")[i % 2] for i in range(20))
    assert found[50].lang == "de" and len(found) == 22
    assert page_languages(spark.createDataFrame([], "page_id long, url string, html string"), docs).count() == 0


def test_near_duplicates_move_few_texts_that_are_not_compared(spark):
    from alertwise.llm.minhash import _likely_asked
    texts = spark.range(-5000, 5000).selectExpr("id", "concat('text ', id) AS text")
    asked = texts.where("id % 50 = 0").select("id")
    found = {r.id for r in _likely_asked(texts, asked).collect()}
    assert {r.id for r in asked.collect()} <= found and len(found) < 220
    assert _likely_asked(texts, asked.limit(0)).isEmpty()


def shuffled_bytes(spark, job):
    """How much the job's shuffles write."""
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    files = lambda: {str(p): p.stat().st_size for d in folders for p in Path(d.getPath()).glob("*/shuffle_*.data")}
    before = files()
    job()
    return sum(size for path, size in files().items() if path not in before)


@pytest.mark.parametrize("stage", [corpus_pipeline.exact_dedup, corpus_pipeline.source_mixture])
def test_stages_leave_texts_where_they_lie(spark, stage):
    # Made-up texts that hardly compress; one in fifty is there twice.
    digits = Random(5)
    texts = [" ".join(f"{digits.getrandbits(64):x}" for _ in range(400)) for _ in range(2000)]
    rows = [(digits.getrandbits(62), t, "en", "ab"[i % 2]) for i, t in enumerate(texts + texts[::50])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(8)
    path = work_path(spark, "texts")
    docs.write.parquet(path)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "8k",  # as if the table were much larger
                "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"}  # leaves the files to be measured
    usual = {name: spark.conf.get(name) for name in settings}
    kept = []
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        moved = shuffled_bytes(spark, lambda: kept.extend(stage(spark, spark.read.parquet(path), "").collect()))
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    assert len({r.text for r in kept}) > 1000
    assert moved < sum(map(len, texts)) / 5


def test_comparing_texts_that_share_passages_stores_little(spark):
    # Made-up texts; six at a time share two thirds of their words, so that they meet in buckets but aren't similar.
    digits = Random(6)
    word = lambda: f"{digits.getrandbits(64):x}"
    shared = [[word() for _ in range(270)] for _ in range(300)]
    texts = [" ".join(s + [word() for _ in range(130)]) for s in shared for _ in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder = Path(work_path(spark, "stages").removeprefix("file:")).parent
    stored = lambda: sum(p.stat().st_size for p in folder.glob("*/*.parquet"))
    before = stored()
    assert near_duplicates(docs).where("kept").count() == len(texts)
    assert stored() - before < sum(map(len, texts)) / 4


def test_documents_are_repeated_as_the_mix_takes_them(spark):
    # Made-up sources: the mix takes some documents several times and leaves others out.
    rows = [(i, words(1 + i * 37 % 300, i), "aaaabbc"[i % 7] if i % 11 else None) for i in range(1500)]
    rows += [(2000, "", "a"), (2001, None, "b"), (2002, " \n", None), (2003, "", "wordless")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    expected = {r.doc_id: int(r.taken / r.size + 0.5) for r in mix_sources(docs).collect() if r.size}
    assert {0, 1, 2} <= set(expected.values())
    found = collections.Counter(r.doc_id for r in corpus_pipeline.source_mixture(spark, docs, "").collect())
    assert found == {i: n for i, n in expected.items() if n}
