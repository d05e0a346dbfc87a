"""Main text of made-up pages, with and without helpful markup."""

import pytest

from lumenlog.llm import page_templates
from lumenlog.llm.page_templates import article_of, extract_articles, read_page

SCHEMA = "page_id long, url string, html string, host string, article string"


def plain(i):
    """A page without telling tags: only its siblings show what is frame."""
    return f"""<div class=top><div>Welcome to the shop</div></div><div class=x{i}><a href=/a>Item {i}</a> <a href=/b>More</a></div>
    <div class=body><div>Story {i} &amp; its\n  end</div><div>Second <i>part</i> {i % 3}</div></div><div class=end>All rights</div>"""


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, f"http://Shop.example/{i}", plain(i), "mine", "old") for i in range(12)]
    rows += [(20, "http://few.example/", plain(1), "mine", None), (21, "http://shop.example/x", None, None, None), rows[3]]
    rows += [(22, None, "", None, None), (23, "no url", "<p>one<p>two</b> three<br>four", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("broadcast", [10**6, 0])
def test_template_text_goes(pages, monkeypatch, broadcast):
    monkeypatch.setattr(page_templates, "BROADCAST_TOKENS", broadcast)
    rows = extract_articles(pages).collect()
    found = {r.page_id: r.article for r in rows}
    assert len(rows) == 17 and all(r.host == "mine" for r in rows if r.page_id <= 20)
    assert [found[i] for i in range(12)] == [f"Story {i} & its end\nSecond part {i % 3}" for i in range(12)]
    # One page alone doesn't tell its frame, but links do tell a menu.
    assert found[20] == "Welcome to the shop\nStory 1 & its end\nSecond part 1\nAll rights"
    assert (found[21], found[22], found[23]) == ("", "", "one\ntwo three four")


def test_equal_pages_keep_their_text(spark):
    rows = [(i, "http://a.example/", "<article><p>Same story</p></article>", "", "") for i in range(15)]
    assert {r.article for r in extract_articles(spark.createDataFrame(rows, SCHEMA)).collect()} == {"Same story"}


def test_no_pages(spark):
    assert extract_articles(spark.createDataFrame([], SCHEMA)).collect() == []


def test_parts_around_the_article():
    html = """<!doctype html><html><head><title>T</title><script>var a = "</p><article>";</script></head><body>
    <header><p>Site</p></header><nav><ul><li>Home<li>News</ul></nav><!-- <p>hidden</p> --><div class="cookie-notice">We use</div>
    <main><article><header><h1>Head</h1></header><p title="a > b"><b>First 1 < 2<p>Second</b> <a href=x>link</a>&nbsp;&eacute;
    <form><button>Go</button>Name</form><table><tr><td>c1<td>c2</table><section id="comments"><p>I agree</p></section>
    <footer>By me</footer></article><aside>See also</aside></main><footer><p>Imprint</p></footer>"""
    assert article_of(read_page(html), None, None, None).split("\n") == ["Head", "First 1 < 2", "Second link é", "c1", "c2"]


def test_frame_of_the_pages_table(spark, sf):
    """The articles of the table hold paragraphs alone, so cutting at tags gives the same."""
    import re
    from html import unescape

    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf}/pages.parquet").collect()}
    for row in page_templates.page_articles(spark, sf).collect():
        inner = pages[row.page_id].split("<article>")[1].split("</article>")[0]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", inner)]
        assert row.text == "\n".join(filter(None, blocks)) and row.n_chars == len(row.text)
