from ledgerlens.llm import html_text

ARTICLE = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body class="page">
<header>Site</header><nav><ul><li>Menu</li></ul></nav><div class="cookie-notice">Accept</div><script>var t="<p>no</p>";</script>
<article><header><h1>Title &amp; more</h1></header><p>One <b>bold</b>&nbsp;word,<br>same  block<p>Two &lt;3 &eacute;
<div id="ad-7">Buy</div><!-- <p>no</p> --><form>Mail</form><ul><li>a</li><li>b</ul><section class='comments'>First!</section>end</article>
<aside>Side</aside><footer>Foot</footer></body></html>"""


def test_only_the_article_is_left():
    assert html_text.main_text(ARTICLE) == "Title & more\nOne bold word, same block\nTwo <3 é\na\nb\nend"


def test_broken_pages():
    for page, text in {"": "", None: "", "plain": "plain", "<p>a<p>b": "a\nb", "<article><p>cut <b>off": "cut off", "1 < 2 &amp; 3 > 2": "1 < 2 & 3 > 2", "<script>x": "", "</p>a</div>": "a"}.items():
        assert html_text.main_text(page) == text


def test_marker_words_never_drop_the_article():
    for page in (
        '<body class="has-sidebar"><p>Story</p></body>',
        '<body class="sidebar"><p>Story</p></body>',
        '<article class="post no-comments"><p>Story</p></article>',
        '<article class="sponsored"><p>Story</p></article>',
        '<div class="sidebar"><article><p>Story</p></article></div>',
        '<div id="widget"><main class="social"><p>Story</p></main></div>',
        '<div class="with-sidebar"><p>Story</p></div><div class="site-footer">Foot</div><div class="ad-7">Buy</div>',
        '<main><article><p>Story</p></article><div id="comments"><article class="comment">First!</article></div></main>',
    ):
        assert html_text.main_text(page) == "Story", page


def test_what_a_site_repeats_is_removed(spark):
    page = lambda i: f'<body><div><p>Welcome to our site</p></div><div id="x"><p>Story number {i} tells {"much " * 20}</p><p>The end.</p></div></body>'
    article = lambda i: f"<article><p>Licence terms.</p><p>Own words {i} {'more ' * 9}</p></article>"
    rows = [(i, "http://a.example/" + str(i), page(i), "x") for i in range(12)]
    rows += [(100 + i, "http://b.example/" + str(i), article(i), "x") for i in range(12)]
    rows += [(200, "http://c.example/", page(200), "x"), (201, None, None, "x"), (202, "no url", "", "x"), (203, "http://d.example/", "<p>" + "long " * 90_000, "x")]
    found = {r.page_id: r for r in html_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert len(found) == len(rows)
    assert found[3].text == "Story number 3 tells" + " much" * 20
    assert found[103].text.startswith("Licence terms.\nOwn words 3")
    assert found[200].text.startswith("Welcome to our site\nStory number 200") and found[200].text.endswith("The end.")
    assert found[201].text == found[202].text == "" and found[203].n_chars == 5 * 90_000 - 1


def test_copies_of_a_page_are_no_template(spark):
    page = lambda i: "<body><p>Shared notice</p>" + "".join(f"<p>Page {i} part {k} of the story</p>" for k in range(4)) + "</body>"
    rows = [(i, f"http://a.example/{i}", page(i if i < 10 else 10)) for i in range(20)]
    found = {r.page_id: r.text for r in html_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "\n".join(f"Page {min(i, 10)} part {k} of the story" for k in range(4)) for i in range(20)}


def test_a_notice_of_one_section_of_a_large_site_is_removed(spark):
    page = lambda i: f"<body>{'<p>Section notice</p>' if i < 1000 else ''}<p>Story number {i} tells much more</p></body>"
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(6000)]
    found = html_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: f"Story number {i} tells much more" for i in range(6000)}


def test_no_pages(spark):
    assert html_text.extracted(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_nesting_of_any_depth():
    n = 100_000
    assert html_text.main_text("<div>" * n + "<p>Deep story" + "</div>" * n) == "Deep story"
    assert html_text.main_text("<p>Top" + "<b>" * n + "deep" + "</i></p>" * n) == "Topdeep"
    assert len(html_text.candidates("<section>x" * 2000)[0]) > 900


def test_a_teaser_is_not_the_article():
    story = "<p>" + "The long story goes on. " * 20 + "</p>"
    page = f'<body><div><article><h2>Read this too</h2><p>A teaser.</p></article></div><div id="story">{story}<p>The end.</p></div></body>'
    assert html_text.main_text(page) == ("The long story goes on. " * 20).strip() + "\nThe end."


def test_names_that_tell_and_names_that_hint():
    """Class names as sites use them; what they hold is made up for the test."""
    article = lambda name, inner: f'<article><p>Story</p><div class="{name}">{inner}</div></article>'
    for name in "user-comments reader-comments disqus_thread ad-slot google-ad cookie-consent newsletter-signup article-comments-list".split():
        assert html_text.main_text(article(name, "<p>Not the story</p>")) == "Story", name
    for name in "no-comments has-sidebar social-policy share-price".split():
        assert html_text.main_text(article(name, "<p>More of it</p>")) == "Story\nMore of it", name
    links = "<ul><li><a href='/a'>One</a></li><li><a href='/b'>Two</a></li></ul>"
    assert html_text.main_text(article("related-stories", links)) == "Story"
    assert html_text.main_text(article("further-reading", links)) == "Story\nOne\nTwo"
