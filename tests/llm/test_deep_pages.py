"""Pages nested far deeper than any real one, made up for the test."""

from alertwise.llm.wrappers import extract_main_text


def test_deeply_nested_pages(spark):
    deep = 10_000
    pages = [
        "<article><p>Before</p>" + "<div>" * deep + "deepest" + "</div>" * deep + "<p>after</p></article><footer>no</footer>",
        "<div>" * deep + "never closed", "<div>" * deep + "<nav>menu</nav><p>text</p>" + "</div>" * deep + "end",
        "<article><p>An ordinary page</p></article>"]
    rows = [(i, f"https://host{i % 2}.test/{i}", html) for i, html in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[0] == "Before deepest after" and texts[3] == "An ordinary page"
    assert texts[2] == "text end"
