"""Main text of web pages, found with one inferred page pattern (wrapper) per host.

Pages of a host come from few templates.  A wrapper is a regular expression
over the page's elements without alternatives: elements in sequence, some
optional, some repeated, with slots for text.  It is inferred by aligning the
host's pages one after the other, and shows which part of the template holds the
article.  On pages without an article element, text that stays the same across the
host's pages belongs to the template; where texts differ, the template has a slot,
and its text is the page's own.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.functions.lineage import cut_lineage
from alertwise.functions.shipping import ensure_on_executors
from alertwise.llm.frames import spread_join, text_or_empty

# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements inside a line of text; all others begin a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# A start tag of these closes an open element of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1",
                  "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "pre", "section", "table", "ul"}
# Elements that never hold main text.
ASIDE_TAGS = {"aside", "button", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object", "script",
              "select", "style", "svg", "template", "textarea"}
# Names in class, id and role that mark page furniture, alone or together with words about layout.
ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "login", "masthead",
               "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup",
               "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
               "toolbar", "widget"}
LAYOUT_WORDS = {"area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "form",
                "icons", "inner", "item", "items", "left", "links", "list", "main", "outer", "panel", "posts", "primary",
                "reader", "readers", "replies", "reply", "right", "secondary", "section", "signup", "site", "slot", "stories",
                "story", "thread", "top", "unit", "user", "users", "wrap", "wrapper"}
# Inside an article these may name a part of its story: a warning to the reader, a restaurant's menu.
STORY_WORDS = {"banner", "complementary", "menu", "notice", "notices", "search"}
AD_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "sponsored"}
COMMENT_WORDS = {"comment", "comments", "disqus"}
HEADER_WORDS = {"bar", "container", "header", "inner", "main", "site", "top", "wrap", "wrapper"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
MAIN_TAGS = ("article", "main")
MIN_PAGES = 3  # text on fewer different pages isn't taken for template text
NESTED = 200  # levels; as in browsers, elements nested deeper become siblings at this level
GROUP = "(group)"


class Element:
    """An element of a page or wrapper: label, children, whether optional or repeated, and words seen in it."""

    __slots__ = ("label", "children", "optional", "repeated", "words", "linked")

    def __init__(self, label: str, children=(), optional=False, repeated=False, words=0, linked=0):
        self.label, self.children = label, list(children)
        self.optional, self.repeated, self.words, self.linked = optional, repeated, words, linked

    def plain(self) -> list:
        return [self.label, int(self.optional), int(self.repeated), self.words, self.linked,
                [c.plain() for c in self.children]]

    @classmethod
    def of(cls, plain: list) -> Element:
        label, optional, repeated, words, linked, children = plain
        return cls(label, map(cls.of, children), bool(optional), bool(repeated), words, linked)

    def expression(self) -> str:
        """The wrapper as text, for people to read."""
        inner = "".join(c.expression() for c in self.children)
        body = f"({inner})" if self.label == GROUP else "#text" if self.label == "#text" else f"<{self.label}>{inner}</>"
        mark = {(0, 0): "", (1, 0): "?", (0, 1): "+", (1, 1): "*"}[int(self.optional), int(self.repeated)]
        return f"({body}){mark}" if mark and self.label != GROUP else body + mark


class PageReader(HTMLParser):
    """Reads a page into elements and text; badly nested and unclosed elements are closed where browsers close them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("page")
        self.stack = [("page", self.root)]
        self.texts: list[tuple[tuple[str, ...] | None, str]] = []  # labels from the root, text; None starts a new block
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.handle_data("\n")
            return
        if tag in ENDS_PARAGRAPH:
            self._close({"p"}, ENDS_PARAGRAPH | {"td", "th", "li"} - {"p"})
        if tag in CLOSES:
            self._close(CLOSES[tag], {"article", "dl", "ol", "section", "table", "ul", "div"})
        if tag not in INLINE:
            self.texts.append((None, ""))
        if tag in VOID:
            return
        if attrs or tag == "header":
            around = {t for t, _ in self.stack}
            element = Element(label(tag, dict(attrs), not around.isdisjoint(MAIN_TAGS), "section" in around))
        else:
            element = Element(tag)
        self.stack[:NESTED][-1][1].children.append(element)
        self.stack.append((tag, element))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.texts.append((None, ""))
        self._close({tag}, set())

    def _close(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` lies around it."""
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth][0] in tags:
                del self.stack[depth:]
                return
            if self.stack[depth][0] in within:
                return

    def handle_data(self, data: str) -> None:
        element = self.stack[-1][1]
        count = len(data.split())
        if count:
            if not element.children or element.children[-1].label != "#text":
                element.children.append(Element("#text"))
            linked = any(tag == "a" for tag, _ in self.stack)
            element.children[-1].words += count
            element.children[-1].linked += count * linked
        around = [*self.stack[1:NESTED], *self.stack[NESTED:][-1:]]
        self.texts.append((tuple(e.label for _, e in around), data))


def label(tag: str, attrs: dict, in_article: bool, in_section: bool) -> str:
    """Tag, with the furniture names of its class, id and role: all that matters for telling template parts apart.

    Ids of headings, of sections and of whatever lies inside an article name
    topics, so they count only where they name the readers' comments.
    """
    anchor = attrs.get("id") or ""
    if tag in HEADINGS or (in_article or tag == "section") and COMMENT_WORDS.isdisjoint(_words(anchor)):
        anchor = ""
    names = f"{attrs.get('class') or ''} {anchor} {attrs.get('role') or ''}"
    return _marked(tag, names, in_article, in_article or in_section)


def _words(name: str) -> set[str]:
    return set(re.split(r"[^a-z]+", name.lower())) - {""}


@lru_cache(1 << 14)
def _marked(tag: str, names: str, in_article: bool, in_part: bool) -> str:
    """``in_part``: the element lies in a part of the page with a header of its own, which belongs to the text."""
    known = ASIDE_WORDS
    if in_article and tag in INLINE:
        known = AD_WORDS  # other names mark words of the text, such as comments in program code
    elif in_article or tag == "article":
        known = ASIDE_WORDS - STORY_WORDS
    marks = {"header"} if tag == "header" and not in_part else set()
    for name in names.split():
        words = _words(name)
        if words <= ASIDE_WORDS | LAYOUT_WORDS:
            marks |= words & known
        if not in_part and tag in ("div", "section") and "header" in words and words <= HEADER_WORDS:
            marks.add("header")
    return ".".join([tag, *sorted(marks)])


@lru_cache(1 << 14)
def is_aside(name: str) -> bool:
    tag, *marks = name.split(".")
    return tag in ASIDE_TAGS or (bool(marks) and tag not in ("html", "body", "main"))


def fold(elements: list[Element]) -> list[Element]:
    """Turn elements that recur among their siblings into repeated ones, or into one repeated group of optional ones."""
    folded: list[Element] = []
    places: dict[str, int] = {}
    for element in elements:
        members = {c.label for c in element.children} if element.label == GROUP else {element.label}
        known = [places[m] for m in members if m in places]
        if not known:
            places.update(dict.fromkeys(members, len(folded)))
            folded.append(element)
            continue
        start = min(known)
        tail = [*folded[start:], element]
        if len(tail) == 2 and tail[0].label == tail[1].label != GROUP:
            merged = align(tail[0], tail[1])
            merged.repeated = True
        else:
            inner: dict[str, Element] = {}
            for part in tail:
                for item in part.children if part.label == GROUP else [part]:
                    inner[item.label] = align(inner[item.label], item) if item.label in inner else item
                    inner[item.label].optional = True
            merged = Element(GROUP, inner.values(), any(t.optional for t in tail), True)
        folded[start:] = [merged]
        places = {m: min(i, start) for m, i in places.items()}
        places.update(dict.fromkeys(members, start))
    return folded


def align(a: Element, b: Element) -> Element:
    """The smallest pattern that covers both elements: what only one has becomes optional, what recurs is repeated."""
    merged = Element(a.label, (), a.optional or b.optional, a.repeated or b.repeated, a.words + b.words, a.linked + b.linked)
    left, right = a.children, b.children
    children: list[Element] = []
    if [c.label for c in left] == [c.label for c in right]:
        children = [align(x, y) for x, y in zip(left, right)]
    else:
        matcher = SequenceMatcher(None, [c.label for c in left], [c.label for c in right], autojunk=False)
        for kind, i, j, k, m in matcher.get_opcodes():
            if kind == "equal":
                children += [align(x, y) for x, y in zip(left[i:j], right[k:m])]
            else:
                for only in (*left[i:j], *right[k:m]):
                    only.optional = True
                    children.append(only)
    merged.children = fold(children)
    return merged


def page_pattern(element: Element) -> Element:
    element.children = fold([page_pattern(c) for c in element.children])
    return element


def content_path(wrapper: Element) -> list[str]:
    """Labels from the root to the host's article with the most text, or else main element; empty where it has neither."""
    def weight(e: Element) -> int:
        return 0 if is_aside(e.label) else e.words - e.linked + sum(map(weight, e.children))

    def named(e: Element, tag: str) -> Iterator[tuple[int, list[str]]]:
        for c in e.children:
            if c.label == GROUP:
                yield from named(c, tag)
            elif c.label.split(".")[0] == tag:
                yield weight(c), [c.label]
            elif not is_aside(c.label):
                yield from ((words, [c.label, *below]) for words, below in named(c, tag))

    for tag in MAIN_TAGS:
        words, path = max(named(wrapper, tag), key=lambda found: found[0], default=(0, []))
        if words:
            return path
    return []


def own_path(texts: list) -> tuple[str, ...]:
    """Labels from the root to the page's own first article, or else main element; empty where it has neither."""
    paths = dict.fromkeys(labels for labels, text in texts if labels is not None and text.strip())
    for tag in MAIN_TAGS:
        for labels in paths:
            place = next((i for i, name in enumerate(labels, 1) if name.split(".")[0] == tag), 0)
            if place and not any(map(is_aside, labels)):
                return labels[:place]
    return ()


def page_blocks(texts: list) -> Iterator[tuple[tuple[str, ...], str]]:
    """Blocks of text outside furniture, in page order: labels of the first text, and the text with single spaces."""
    first, block = None, []
    for labels, text in [*texts, (None, "")]:
        if labels is not None:
            if not any(map(is_aside, labels)):
                first = labels if first is None else first
                block.append(text)
        elif block:
            if text := " ".join("".join(block).split()):
                yield first, text
            first, block = None, []


def text_key(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def main_text(html: str, path: list[str], fixed: set[int]) -> str:
    """Text without furniture of the article at ``path``, or else of the page's own article.

    A page without any gives its whole text, less the template's ``fixed`` texts.
    """
    texts = PageReader(html).texts
    start = tuple(path)
    if not any(labels is not None and labels[:len(start)] == start and text.strip() for labels, text in texts):
        start = own_path(texts)
    return " ".join(text for labels, text in page_blocks(texts)
                    if labels[:len(start)] == start and (start or not fixed or text_key(text) not in fixed))


def _merge_host(rows: pd.DataFrame) -> pd.DataFrame:
    merged = None
    for text in rows["wrapper"]:
        wrapper = Element.of(json.loads(text))
        merged = wrapper if merged is None else align(merged, wrapper)
    return rows.iloc[:1].assign(wrapper=json.dumps(merged.plain()))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host: host_key, wrapper (JSON) and fixed (keys of the template's texts, separated by spaces).

    Each task aligns the pages it reads, host by host, so only wrappers and
    keys of texts are shuffled.  Wrappers are merged in two levels, so a host
    found in every task doesn't send all its partial wrappers to one task at once.
    """
    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, Element] = {}
        for batch in batches:
            found = []
            for host, html in zip(batch["host_key"], batch["html"]):
                reader = PageReader(html)
                if not own_path(reader.texts):
                    texts = {text_key(text): text for _, text in page_blocks(reader.texts)}
                    page_key = text_key(" ".join(map(str, sorted(texts))))
                    found += [(host, None, page_key, key, len(text), text_key(" ".join(text.split(None, 5)[:5])))
                              for key, text in texts.items()]
                page = page_pattern(reader.root)
                wrappers[host] = align(wrappers[host], page) if host in wrappers else page
            yield pd.DataFrame(found, columns=columns).astype({c: "Int64" for c in columns[2:]})
        yield pd.DataFrame({"host_key": list(wrappers), "wrapper": [json.dumps(w.plain()) for w in wrappers.values()]},
                           dtype=object).reindex(columns=columns).astype({c: "Int64" for c in columns[2:]})

    columns = ["host_key", "wrapper", "page", "text", "length", "opening"]
    read = cut_lineage(pages.select("host_key", "html").mapInPandas(
        infer, "host_key string, wrapper string, page long, text long, length long, opening long"))
    partial = read.where("wrapper IS NOT NULL").select("host_key", "wrapper", F.pmod(F.xxhash64("wrapper"), F.lit(32)).alias("part"))
    schema = "host_key string, wrapper string, part long"
    merged = partial.groupBy("host_key", "part").applyInPandas(_merge_host, schema)
    merged = merged.groupBy("host_key").applyInPandas(_merge_host, schema).drop("part")
    fixed = fixed_texts(read.where("wrapper IS NULL")).groupBy("host_key").agg(
        F.array_join(F.collect_list(F.col("text").cast("string")), " ").alias("fixed"))
    return merged.join(fixed, "host_key", "left").withColumn("fixed", F.coalesce("fixed", F.lit("")))


def fixed_texts(texts: DataFrame) -> DataFrame:
    """Texts (host_key, text) that stay the same on most of a host's different pages without an article.

    Pages that are copies of each other share text without any template.  So a
    page is known by its story, the opening words of its longest text that
    isn't found on most pages, and a text is fixed if it comes with most of the
    host's stories.  A host has fewer fixed texts than two pages have texts.
    """
    def on_most(found: DataFrame, unit: str) -> DataFrame:
        known = found.where(F.col(unit).isNotNull())
        every = known.select("host_key", unit).distinct().groupBy("host_key").agg(F.count(F.lit(1)).alias("all"))
        counts = (known.select("host_key", "text", unit).distinct().groupBy("host_key", "text")
                  .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_PAGES))
        return counts.join(every, "host_key").where("2 * n > all").select("host_key", "text")

    recurring = cut_lineage(on_most(texts, "page")).withColumn("recurs", F.lit(True))
    marked = spread_join(texts, recurring, ["host_key", "text"], "left")
    own = F.col("recurs").isNull()
    stories = marked.groupBy("host_key", "page").agg(
        F.max_by(F.when(own, F.col("opening")), F.when(own, F.col("length"))).alias("story"),
        F.collect_set(F.when(~own, F.col("text"))).alias("texts"))
    return on_most(cut_lineage(stories.select("host_key", "story", F.explode_outer("texts").alias("text"))), "story").where(
        "text IS NOT NULL")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text (the article's text) and n_chars.

    The text is that of the host's article or main element, or else of the
    page's own, without menus, adverts, boxes for sharing or subscribing and
    readers' comments.  A page with neither element gives its whole text without
    furniture and without text that stays the same across the host's pages of
    that kind.  That takes three different pages at least; smaller hosts keep
    such text.

    Null or empty html gives empty text.  Pages without a host in their address
    share one wrapper.  Repeated rows each give a row; an empty table gives none.
    """
    ensure_on_executors(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/?#]*//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", text_or_empty(F.col("html")).alias("html"), host.alias("host_key"))
    wrappers = cut_lineage(host_wrappers(rows))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates: dict[str, tuple[list[str], set[int]]] = {}
        for batch in batches:
            for host_key, wrapper, fixed in set(zip(batch["host_key"], batch["wrapper"], batch["fixed"])):
                if host_key not in templates:
                    templates[host_key] = content_path(Element.of(json.loads(wrapper))), set(map(int, fixed.split()))
            text = [main_text(html, *templates[h]) for html, h in zip(batch["html"], batch["host_key"])]
            yield batch[["page_id", "url"]].assign(text=pd.Series(text, index=batch.index, dtype=object))

    id_type = pages.schema["page_id"].dataType.simpleString()
    return (spread_join(rows, wrappers, ["host_key"])
            .mapInPandas(extract, f"page_id {id_type}, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))
