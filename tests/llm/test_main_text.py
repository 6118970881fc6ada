from timeslice.llm.main_text import count_kinds, extract_main_text, fit_weights, main_text, weights_from

# Pages made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a>News</a></li></ul></nav><div class="ad">Buy this now</div>
<article><h1>Head&amp;line</h1><p>First <b>para</b>
 graph.<br>Same block.<p>Second &lt;one&gt;.<ul><li>An item</li></ul><aside>Not this</aside>
<form><input>Mail</form><p>The last one is a little longer, as most paragraphs are, and ends here.</p><div class="comment-list"><p>I disagree with all of this at great length</p></div></article>
<footer>&copy; Someone</footer></body></html>"""
TEXT = "Head&line\n\nFirst para graph. Same block.\n\nSecond <one>.\n\nAn item\n\nThe last one is a little longer, as most paragraphs are, and ends here."


def test_marked_page():
    assert main_text(PAGE, weights_from({})) == TEXT


def test_learned_weights_work_without_marks():
    weights = weights_from(count_kinds(PAGE))
    assert main_text(PAGE.replace("article", "div"), weights) == TEXT


def test_odd_pages(spark):
    weights = weights_from({})
    assert [main_text(x, weights) for x in (None, "", "<", "plain words", "<p>a<p", "<script>x", "<!-- never closed")] == ["", "", "<", "plain words", "a", "", ""]
    assert main_text("<p>" + "word " * 200_000, weights).count("word") == 200_000
    assert main_text("<a b='" * 20_000, weights) == ""
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "y"), (1, "u", PAGE, "x")], "page_id bigint, url string, html string, text string")
    found = extract_main_text(pages, fit_weights(pages)).collect()
    assert sorted(tuple(r) for r in found if r.url) == [(1, "u", TEXT)] * 2 and len(found) == 3
    assert extract_main_text(pages.limit(0), fit_weights(pages.limit(0))).count() == 0


def test_names_of_wrappers_cost_no_text():
    weights = weights_from({})
    for start, end in [('<body class="has-sidebar">', "</body>"), ('<body><div class="no-banner">', "</div></body>"), ("<body><form>", "</form></body>")]:
        wrapped = PAGE.replace("<body>", start).replace("</body>", end)
        assert main_text(wrapped, weights) == TEXT
        plain = main_text(wrapped.replace("article>", "div>"), weights)
        assert "First para graph." in plain and "The last one" in plain and "Home" not in plain
    teaser = '<aside class="related"><article>Read this too</article></aside>'
    assert main_text(PAGE.replace("<footer>", teaser + "<footer>"), weights) == TEXT


def test_text_around_the_article_stays_out():
    header = "<header><h2>The Daily Example</h2><p>Your daily paper since 1900, now with more pages and pictures</p></header>"
    notice = "<div><p>We are moving to a new address soon, please update your bookmarks before the end of the month</p></div>"
    after = "<p>All texts on this site are made by our own editors, and may be shared with a link to this page</p>"
    page = PAGE.replace("<article>", header + notice + "<article>").replace("</article>", "</article>" + after)
    learned = weights_from({kind: tuple(3 * n for n in counts) for kind, counts in count_kinds(page).items()})
    assert main_text(page, weights_from({})) == main_text(page, learned) == TEXT
    unmarked = main_text(PAGE.replace("<article>", header + "<article>").replace("article>", "div>"), learned)
    assert "First para graph." in unmarked and "daily paper" not in unmarked
