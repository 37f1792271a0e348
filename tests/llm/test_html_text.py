import time

import pytest

from tidemark.llm.html_text import extract_text, run_extract_pages, text_blocks

# Made-up pages and the main text that they hold.
PAGES = {
    "sections": ("""<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
        <header><a href="/">Home</a> The Daily Page</header><nav><ul><li><a href=a>News</a><li><a href=b>Sport</a></ul></nav>
        <div class="cookie-notice">We use cookies on this site.</div>
        <article><header><h1>A  title &amp; more</h1></header><p>Short.</p><p>It costs &euro;5&nbsp;or so,<br>he said.
        <div class="ad">Buy now!</div><p>An <b>im</b>portant <a href=x>link</a>.</p><script>var t = "</p>";</script>
        <form><input> <label>Mail</label></form></article>
        <section id="comments"><article><p>Reader: I liked this very much, thank you for writing it all down.</p></article></section>
        <aside>Most read pieces of the week</aside><footer>&copy; 2020 The Daily Page</footer></body></html>""",
                 "A title & more\nShort.\nIt costs €5 or so, he said.\nAn important link."),
    "no sections": ("""<div><a href=1>Home</a></div><div><a href=2>Shop</a></div><h1>How we walked up the old hill road</h1>
        <p>""" + "The road was long and dry and we went on. " * 5 + "</p><p>" + "Then it rained for days and we went home. " * 4
                    + """</p><div><a href=3>Next</a></div><div><a href=4>Back</a></div><div>&copy; us</div>""",
                    "How we walked up the old hill road\n" + ("The road was long and dry and we went on. " * 5).strip() + "\n"
                    + ("Then it rained for days and we went home. " * 4).strip()),
    "cut off": ("<nav><a href=1>x</a></nav><article><p>One &lt; two<p>Three <!-- never closed", "One < two\nThree"),
    "only links": ("<ul>" + "<li><a href=x>Some place</a></li>" * 9 + "</ul>", ""),
    "empty": ("", ""),
    "missing": (None, ""),
}


def test_pages(spark):
    rows = [(name, html, "old") for name, (html, _) in PAGES.items()] * 2
    got = extract_text(spark.createDataFrame(rows, "url string, html string, text string")).collect()
    assert len(got) == 2 * len(PAGES)
    for r in got:
        assert r.text == PAGES[r.url][1], r.url
        assert r.n_chars == len(r.text)
    assert extract_text(spark.createDataFrame([], "html string")).count() == 0


def test_linked_words_of_an_article_stay(spark):
    page = "<nav><a href=1>a b c</a></nav><article><h1>One</h1>" + "".join(
        f"<p>{'word ' * (10 - n)}<a href=x>{'link ' * n}</a></p><p>Yes.</p>" for n in range(6)) + "</article><div>after all that</div>"
    text = extract_text(spark.createDataFrame([(page,)], "html string")).first().text
    assert text.split("\n") == ["One"] + [line for n in range(6) for line in (" ".join(["word"] * (10 - n) + ["link"] * n), "Yes.")]


def test_whole_table(spark, tables):
    """The table's pages hold their text in one article; all of it is kept and nothing else."""
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{tables}/sf0.01/pages.parquet").collect()}
    got = run_extract_pages(spark, f"{tables}/sf0.01").collect()
    assert len(got) == len(pages)
    for r in got:
        article = pages[r.page_id].split("<article>")[1].split("</article>")[0]
        assert r.text.split("\n") == [b[0] for b in text_blocks(article)]


@pytest.mark.parametrize("markup", ["<", "<!--", "<a ", "</", "&", "&#", "<p x='", "<script>", "<![", "<?", "<li>", "<b>", "<table><td>", "</b>",
                                    "<div>", "<p x=", "<a href=\"'>"])
def test_time_grows_with_length_only(markup):
    start = time.process_time()
    text_blocks(markup * 50_000)
    assert time.process_time() - start < 10
