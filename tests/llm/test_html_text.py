"""Main text of made-up pages, by markup and by the site's style tree."""

from lendscope.llm.html_text import main_text, page_blocks


STORY = "A long story about the town and the river. " * 5


def texts(html):
    return [b.text for b in page_blocks(html)]


def main_texts(spark, *pages):
    """Main texts of pages on hosts of their own."""
    rows = [(i, f"https://host{i}.example/", html) for i, html in enumerate(pages)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text.replace(STORY.strip(), "S").split("\n") for r in sorted(found)]


def test_blocks_of_broken_pages():
    assert texts("<p>a &amp;  b&nbsp;c<br>d<p><b>e</b>f<div>g</div>") == ["a & b c d", "ef", "g"]
    assert texts('<p title="a>b">one<!-- <p>no --> two<script>"</p>"</script></p><style>x') == ["one two"]
    assert texts("1 < 2 <p>&lt;b&gt;") == ["1 < 2", "<b>"]
    assert texts('<p>a <span class="ad">x <span>y</span> z</span>b</p>') == ["a b", "x y z"]
    assert texts("") == texts("<ul></ul>") == []


def test_markup_of_boilerplate(spark):
    assert main_texts(
        spark,
        f"<nav>x</nav><div class='side ads'>x</div><header>x</header><main><header><h1>t</h1></header>{STORY}</main>",
        f'<p>{STORY}<span class="ad">x <span>y</span> z</span></p>',
        f'<div><a class="banner">x<p>y</div>{STORY}') == [["t", "S"], ["S"], ["S"]]


def test_names_do_not_remove_wrappers_of_the_page(spark):
    assert main_texts(
        spark,
        f'<head><body class="has-sidebar"><nav>x</nav><p>{STORY}</p></body>',
        f'<div class="content no-sidebar"><nav>x</nav><p>{STORY}</p></div>',
        f'<article class="post comment-open"><p>{STORY}</p></article>') == [["S"]] * 3


def test_long_comments_and_forms_beside_the_article_go(spark):
    comments = "".join(f"<li>Reader {i} says that this is so, and {i} times more</li>" for i in range(60))
    options = "".join(f"<option>Country number {i}</option>" for i in range(100))
    assert main_texts(
        spark,
        f'<p>{STORY}</p><section class="comments"><ul>{comments}</ul></section>',
        f'<article><p>{STORY}</p></article><section class="comments"><ul>{comments * 20}</ul></section>',
        f'<article><p>{STORY}</p><section class="comments"><article>{comments}</article></section></article>',
        f"<p>{STORY}</p><form><select>{options}</select>{options}</form>",
        f'<form id="page"><nav>x</nav><p>{STORY}</p></form>',
        f'<div class="has-sidebar"><p>{STORY}</p><div id="comments">{comments}</div></div>') == [["S"]] * 6


def test_text_outside_marked_teasers_stays(spark):
    assert main_texts(spark, f"<div><p>{STORY}</p></div><article>More</article>") == [["S", "More"]]


def test_classes_tell_a_notice_from_the_story_on_small_hosts(spark):
    page = '<div class="text t{0}"><p>Story {0} begins.</p></div><div class="legal"><p>All rights reserved</p></div>'
    rows = [(i, f"https://small.example/{i}", page.format(i)) for i in range(4)]
    got = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r.text for r in got) == [f"Story {i} begins." for i in range(4)]


def test_site_tree_removes_what_all_pages_share(spark):
    schema = "page_id long, url string, html string, host string"
    page = "<div><div>All rights reserved</div><section><p>Story {0} begins.</p>{1}</section></div>"
    rows = [(i, f"https://Site.example/{i}", page.format(i, "<p>More of it.</p>" * (i % 4)), "h") for i in range(40)]
    rows += [(100 + i, "https://site.example/copy", rows[0][2], "h") for i in range(100)]
    rows += [(300, "https://small.example/", page.format("x", ""), "h"), (301, None, None, None), (302, "", "", "h"),
             (303, "//site.example/a", "<article><div>All rights reserved</div></article>", "h")]
    got = {r.page_id: r for r in main_text(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == len(rows) and got[5].host == "h"
    assert got[5].text == "Story 5 begins.\nMore of it."
    assert got[150].text == "Story 0 begins."
    assert got[300].text == "All rights reserved\nStory x begins."
    assert got[301].text == got[302].text == ""
    assert got[303].text == "All rights reserved"
    assert main_text(spark.createDataFrame([], schema)).count() == 0
