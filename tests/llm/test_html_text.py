"""Main texts of made-up pages."""

from tidemark.llm.html_text import Kind, blocks, extract_text, main_text

SHELL = ("<html><head><title>T</title><script>var a='</p><article>';</script></head><body><nav><a>Home</a> <a>News</a></nav>{}"
         "<footer>About us and others</footer></body>")


def texts(spark, folder, rows):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, at string")
    return sorted((r.id or 0, r.text) for r in extract_text(pages, str(folder)).collect())


def test_blocks_of_untidy_markup():
    html = ('<p title="a>b">One &amp; two<br>three&nbsp; <b>fo</b>ur<p>five &lt;p&gt;</div><!-- <p>no --><div class="post comments"><p>no</p></div>'
            '<div class="has-sidebar">six</div><ARTICLE>seven<aside>no</aside><header>eight</header></article>nine <')
    kept = [(b.text, b.main) for b in blocks(html) if b.kind == Kind.TEXT]
    assert kept == [("One & two three four", False), ("five <p>", False), ("six", False), ("seven", True), ("eight", True), ("nine <", False)]


def test_repeats_of_a_host_go_and_articles_stay(spark, tmp_path):
    notice = "<div>We set crumbs on your device to serve you better</div>"
    copy = "<article><p>An article that two pages of this host have</article>"
    rows = [(1, "http://a.org/1", SHELL.format(notice + "<p>The first page has a text of its own"), ""),
            (2, "http://a.org/2", SHELL.format(notice + "<p>While the second one has quite another"), ""),
            (3, "http://b.org/1", SHELL.format(notice + "<p>Elsewhere this is said only once"), ""),
            (4, "http://a.org/3", SHELL.format(copy + notice), ""), (5, "http://a.org/4", SHELL.format(notice + copy), ""),
            (6, None, None, None), (7, "", "", ""), (8, "x", "<p>" + "long " * 100_000, ""), (8, "x", "<p>" + "long " * 100_000, "")]
    article = "An article that two pages of this host have"
    assert texts(spark, tmp_path, rows) == [
        (1, "The first page has a text of its own"), (2, "While the second one has quite another"),
        (3, "We set crumbs on your device to serve you better\nElsewhere this is said only once"), (4, article), (5, article),
        (6, ""), (7, ""), (8, ("long " * 100_000).strip()), (8, ("long " * 100_000).strip())]


def test_sentences_that_start_alike_stay(spark, tmp_path):
    menu = "<ul><li>Home<li>News<li>Sport<li>Weather<li>Contact us</ul>"
    terms = " ".join(f"term{i}" for i in range(60))
    lives = ["He was born in London in 1970.", "He was born in London and went to sea.", "He was born in London"]
    own = ["Later he built bridges in the north", "Nobody saw the ship again after that", "Little else is known of the man"]
    rows = [(k, f"http://a.org/{k}", f"{menu}<h2>Life</h2><p>{life}<p>{more}<p>{terms} read{k}<p>All rights are with us<p>Imprint", "")
            for k, (life, more) in enumerate(zip(lives, own))]
    assert texts(spark, tmp_path, rows) == [(k, f"Life\n{life}\n{more}") for k, (life, more) in enumerate(zip(lives, own))]


def test_ordinary_layouts_keep_their_article():
    text = "<p>The text of the page in a few words"
    kept = "The text of the page in a few words"
    long = "<p>" + " ".join(f"word{i}" for i in range(50))
    pages = {f'<nav>Menu</nav><article class="post category-social">{text}</article>': kept,
             f'<form id="all"><header>Site</header><main>{text}<form>Your name</form></main><div>Search</div></form>': kept,
             f'<div class="content-with-sidebar"><article>{text}</article></div><div class="sidebar">Links</div>': kept,
             f'<div class="content-with-sidebar">{text}</div><div class="site-footer">Links</div>': kept,
             f'<article>{text}<section id="related-work"><p>Others wrote</section><div class="related">too</div></article>': kept + "\nOthers wrote\ntoo",
             f"<article>{text}<p>so <math><mi>a</mi><mo>=</mo><mn>2</mn><annotation>a=2</annotation></math> holds</article>": kept + "\nso a=2 holds",
             f"<article><p>Read this</article>{long}": "Read this\n" + long[3:],
             f'<aside><article>Teaser</article></aside><div id="comments"><article>I disagree</article></div><main>{text}</main>': kept,
             f'<article>{text}<div class="ad">Buy</div><aside>More</aside><ol class="comments"><li>First!</ol></article>': kept,
             f"<form>{text}</form>": kept}
    assert [main_text(html, [])[0] for html in pages] == list(pages.values())


def test_repeats_decide_a_page_without_an_article(spark, tmp_path):
    notice = "<div>This site is read by many people from all over the world every single day</div>"
    rows = [(k, f"http://a.org/{k}", f"<div><p>Only page number {k} says what is written here</div>{notice}", "") for k in range(3)]
    assert texts(spark, tmp_path, rows) == [(k, f"Only page number {k} says what is written here") for k in range(3)]


def test_no_pages(spark, tmp_path):
    assert texts(spark, tmp_path, []) == []
