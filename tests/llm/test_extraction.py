from __future__ import annotations

from html.parser import HTMLParser

from formshift.llm.extraction import extract_main_text, main_text, page_texts, parse

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/x">Menu</a></li></ul></nav><div class="cookie-notice">Cookies</div>
<div id="ad-7">Buy</div><article class="post"><h1>Head &amp; line</h1><p><b>Bo</b>ld &lt;b&gt; &amp;amp;<br>next<p>Second
 <i>part</i>.<form><input value=1>Send</form><aside>Side</aside><!-- no <p>text</p> --><section id="comments"><p>First!</p>
</section></article><footer>&copy; End</footer></body></html>"""


def _texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS templates", "1 AS host")
    return {r.page_id: r.text for r in extract_main_text(pages).collect()}


def test_article_without_surroundings():
    assert main_text(parse(PAGE)) == "Head & line Bold <b> &amp; next Second part."


def test_ids_made_from_headings_stay():
    page = """<article><h2 id="social-policy">Policy</h2><section id="related-work"><p>Work</p></section>
    <h3 id="comments">On comments</h3><div id="comments"><p>First!</p></div><div id="ad-12">Buy</div>
    <div class="cookie-notice">Cookies</div><p class="lead" id="menu-of-the-day">Soup</p></article>"""
    assert main_text(parse(page)) == "Policy Work On comments Soup"


def test_damaged_markup():
    assert main_text(parse("")) == ""
    assert main_text(parse("a < b <p class='x>open")) == "a < b <p class='x>open"
    assert main_text(parse("<div><p>one<div>two</span></p>three")) == "one two three"
    assert main_text(parse("<p>kept<script>lost")) == "kept"
    assert main_text(parse("<!-- never closed <p>x</p>")) == ""


def test_templates_of_a_host_go(spark):
    def page(i):
        return f"<body><div>All our offers</div><div><p>Story {i} begins</p><p>and ends {i}</p></div><div>Call us</div></body>"

    rows = [(i, f"https://shop.example/{i}", page(i)) for i in range(12)]
    rows += [(20 + i, f"https://other.example/{i}", page(i)) for i in range(3)]
    rows += [(40 + i, f"https://copies.example/{i}", page(1)) for i in range(12)]
    found = _texts(spark, rows)
    assert found[3] == "Story 3 begins and ends 3"
    assert found[21] == "All our offers Story 1 begins and ends 1 Call us"
    assert found[45] == found[21]  # copies of one page are not a template


def test_templates_are_a_share_of_the_pages(spark):
    def page(i, shared):
        return f"<div>Menu</div><h2>{'Opening hours' if shared else f'Title {i}'}</h2><p>Story {i}</p>"

    rows = [(i, f"https://large.example/{i}", page(i, i < 12)) for i in range(60)]
    rows += [(100 + i, f"https://small.example/{i}", page(i, i < 1)) for i in range(5)]
    found = _texts(spark, rows)
    assert found[3] == "Opening hours Story 3"  # on many pages, but few of this host's
    assert found[30] == "Title 30 Story 30"
    assert found[100] == "Opening hours Story 0" and found[104] == "Title 4 Story 4"


def test_recurring_passages_in_articles_stay(spark):
    rows = [(i, "https://a.example/", f"<nav>{i}</nav><article><p>Same words.</p><p>{i}</p></article>") for i in range(15)]
    assert _texts(spark, rows) == {i: f"Same words. {i}" for i in range(15)}


def test_odd_rows(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    rows = [(1, None, None), (2, "", ""), (3, "not a url", "plain"), (4, "http://h/", deep), (None, "http://h/", "<p>x"),
            (5, "http://h/", "<p>" + "long " * 200_000)]
    assert _texts(spark, rows) == {1: "", 2: "", 3: "plain", 4: "deep", None: "x", 5: ("long " * 200_000).strip()}
    assert _texts(spark, []) == {}


class Article(HTMLParser):
    """The text inside the article of a page, with a space at each tag but those for bold type."""

    def __init__(self, source: str):
        super().__init__()
        self.inside, self.parts = 0, []
        self.feed(source)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.inside += tag == "article"
        self.parts.append("" if tag == "b" else " ")

    def handle_endtag(self, tag):
        self.inside -= tag == "article"
        self.parts.append("" if tag == "b" else " ")

    def handle_data(self, data):
        if self.inside:
            self.parts.append(data)


def test_pages_table_equals_a_second_parser(spark, tiny_dir, sf_dir):
    for folder in (tiny_dir, sf_dir):
        pages = {r.page_id: r for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
        found = page_texts(spark, folder).collect()
        assert len(found) == len(pages)
        for r in found:
            want = " ".join("".join(Article(pages[r.page_id].html or "").parts).split())
            assert (r.url, r.text, r.n_chars) == (pages[r.page_id].url, want, len(want))
