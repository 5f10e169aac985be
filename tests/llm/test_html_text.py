"""Main text of small made-up pages."""

import time

import pytest

from quoteflow.llm.html_text import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>var x="</p>";</script></head><body>
<header class="site"><h2>Site name, with, commas</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies, many, of, them, here, and, there.</div>
%s<div id="comments"><p>First, reader, comment, with, a, lot, of, commas, in, it.</p></div>
<aside><p>Sidebar, text, which, is, long, too.</p></aside><form>Mail <input name=m><button>Go</button></form>
<footer>&copy; us</footer></body></html>"""
BODY = """<h1>Title &amp; more</h1><p><b>One,\n two.<br>three<p>Four &lt;five&gt; <a href="#">six</a> seven.</p>
<div class="ad">Buy</div><ul><li>point</li><li>other</li></ul><p></p><p>Last.</p>"""
TEXT = "Title & more\n\nOne, two. three\n\nFour <five> six seven.\n\npoint\n\nother\n\nLast."


@pytest.mark.parametrize("around", ["<article>%s</article>", "<main>%s</main>", "<div class='content'>%s</div>", "<div><div><section>%s</section></div></div>",
                                    "<article><header>%s</header></article>"])
def test_only_the_article_is_left(around):
    assert main_text(PAGE % (around % BODY)) == TEXT


def test_sections_side_by_side_are_kept():
    sections = "".join(f"<div><p>Part {i}, which is, of some, length, and has commas.</p></div>" for i in range(4))
    assert main_text(PAGE % f"<div>{sections}</div>").count("Part") == 4


def test_cut_off_and_odd_pages(spark):
    pages = [None, "", "   ", "<p", "plain text", "<article><p>left open", "<nav>only menu</nav>", "<p>" * 3000 + "deep", "<div>" * 3000 + "deep",
             "<article><p>a</b></i></div>b</p></article>"]
    rows = spark.createDataFrame([(i, p, "u", 1) for i, p in enumerate(pages)], "page_id long, html string, text string, n int")
    out = {r.page_id: r.text for r in extract_text(rows).collect()}
    assert [out[i] for i in range(len(pages))] == ["", "", "", out[3], "plain text", "left open", "", "deep", "deep", out[9]]
    assert out[9].replace("\n\n", "") == "ab"


@pytest.mark.parametrize("around", ["<div class='layout with-sidebar'>%s</div>", "<div class='has-comments'>%s</div>", "<div id='search-page'>%s</div>",
                                    "<form action='/'>%s</form>", "<form><div class='has-comments'>%s</div></form>"])
@pytest.mark.parametrize("article", ["<article>%s</article>", "<main>%s</main>", "<div>%s</div>"])
def test_names_of_wrappers_cost_no_article(around, article):
    assert main_text(PAGE % (around % (article % BODY))) == TEXT


@pytest.mark.parametrize("name", ["side-effects", "search-method", "menu-planning", "share-prices", "content-notice-period"])
def test_sections_of_the_article_are_kept_whatever_their_name(name):
    for place in ("class", "id"):
        assert main_text(PAGE % f"<article>{BODY}<div {place}='{name}'><p>Section text.</p></div></article>") == TEXT + "\n\nSection text."


@pytest.mark.parametrize("name", ["comments", "comment-list", "share-buttons", "ad-slot", "post-comments", "related-articles", "newsletter-form"])
def test_parts_of_the_page_inside_the_article_go(name):
    assert main_text(PAGE % f"<article>{BODY}<div class='x {name}'><p>Other text.</p></div></article>") == TEXT


def test_open_comments_and_tags():
    assert main_text("<article><p>Text.</p><!-- note <b>bold</b> <p>more") == "Text."
    assert main_text("<article><p>Text.</p><div class='x") == "Text."
    start = time.process_time()
    for tag in ("b", "center", "x-y"):
        assert main_text("<article><p>Text.</p>" + f"<{tag}>a</i>" * 8000).count("a") == 8000
    assert time.process_time() - start < 6


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).collect() == []


def test_long_comments_do_not_replace_the_article():
    comments = "<div id='comments'>" + "<p>A reader, who writes.</p>" * 9 + "</div>"
    assert main_text(f"<body><article>{BODY}</article>{comments}</body>") == TEXT


@pytest.mark.parametrize("article", ["<article>%s</article>", "<div>%s</div>"])
def test_lists_of_links_in_the_article_are_kept(article):
    sources = "<h2>Sources</h2><ol><li><a href='/a'>First source</a></li><li><a href='/b'>Second source</a></li></ol>"
    assert main_text(PAGE % (article % (BODY + sources))) == TEXT + "\n\nSources\n\nFirst source\n\nSecond source"
    assert main_text("<ul><li><a href='/'>Home</a></li></ul>") == ""
    assert main_text("<article><ul><li><a href='/a'>Source</a></li></ul></article>") == "Source"


def test_short_sections_beside_a_long_one_are_kept():
    long = "<p>A part, which is long, and has commas, many of them, so that it scores well.</p>" * 12
    menu = "<div><ul><li><a href='/'>Home</a></li><li><a href='/b'>Other pages</a></li></ul></div>"
    text = main_text(PAGE % f"<div>{menu}<div>{long}</div><div><p>Thanks for reading.</p></div></div>")
    assert text.count("A part") == 12 and text.endswith("Thanks for reading.") and "Home" not in text
