"""Main texts of pages that share a template. All pages are made up for the tests."""

from __future__ import annotations

from riskmart.llm import pages

WORDS = "amber birch cedar delta ember fjord grove heron inlet juniper kelp larch".split()


def story(n: int) -> str:
    return " ".join(WORDS[(n * 5 + i * (n + 1)) % len(WORDS)] + str(n) for i in range(12))


def texts(spark, *html: str) -> list[list[str]]:
    rows = [(i, f"http://a.org/{i}", page) for i, page in enumerate(html)]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    return [row.text.split("\n") for row in found.orderBy("row.page_id").select("text").collect()]


def test_layout_names_do_not_remove_content():
    for tag in ("html", "body", "main", "article"):
        for name in ("has-sidebar", "no-sidebar", "sidebar"):
            assert pages.main_text(f'<{tag} class="{name}"><p>one</p></{tag}>', []) == "one"
    page = '<article><p class="share-price">4.20</p><p id="related-work">work</p><p class="big share">x</p></article>'
    assert pages.main_text(page, []) == "4.20\nwork"


def test_notices_repeated_inside_marked_content_are_dropped(spark):
    page = "<main><p>{0}</p>{1}<div>Get our <b>app</b> today, it is free for everyone who reads this site</div><p>end {0}</p></main>"
    found = texts(spark, *[page.format(story(i), f"<p>more {i}</p>" * (i % 3)) for i in range(5)])
    assert found == [[story(i), *[f"more {i}"] * (i % 3), f"end {story(i)}"] for i in range(5)]


def test_constant_text_goes_without_the_varying_blocks_below_it(spark):
    found = texts(spark, *[f"<body><div>Posted by <p>{story(i)}</p></div></body>" for i in range(4)])
    assert found == [[story(i)] for i in range(4)]


def test_text_shared_by_near_copies_stays(spark):
    page = "<body><div>All rights reserved</div><p>{0}</p><p>{1}</p></body>"
    found = texts(spark, page.format(story(1), "first"), page.format(story(1), "second"), page.format(story(2), "third"))
    assert found == [[story(1), "first"], [story(1), "second"], [story(2), "third"]]
    assert texts(spark, page.format(story(1), "first"), page.format(story(1), "second"))[0][1:] == [story(1), "first"]


def test_deeply_nested_pages():
    page = "<div>" * 5000 + "{0}"
    assert pages.main_text(page.format("one"), [page.format("two")]) == "one"


def test_comments_and_adverts_go():
    names = ["comment-section", "user-comments", "ad-slot", "newsletter_signup", "has-comments", "adapter"]
    page = "<article><p>text</p>" + "".join(f'<div class="{name}">{i}</div>' for i, name in enumerate(names)) + "</article>"
    assert pages.main_text(page, []) == "text\n4\n5"


def test_recurring_headings_inside_an_article_stay(spark):
    page = "<main><h1>{0}</h1><h2>Ingredients</h2><p>{1}</p><h2>Method</h2><p>{2}</p><h2>More from this site</h2></main>"
    found = texts(spark, *[page.format(f"dish {i}", story(i), story(i + 5)) for i in range(4)])
    assert found == [[f"dish {i}", "Ingredients", story(i), "Method", story(i + 5)] for i in range(4)]


def test_pages_of_many_paragraphs():
    page = "<body><div>Shop of things</div>" + "<p>{0} {1}</p>" * 10_000 + "<div>All rights reserved</div>"
    others = [page.format(name, "text") for name in ("one", "two", "three")]
    assert pages.main_text(others[0], others[1:]) == "\n".join(["one text"] * 10_000)


def test_template_text_is_found_wherever_it_stands_among_many_siblings():
    terms = "<blockquote>Terms of this site</blockquote>"
    page = "<body>" + "".join(f"<p>Line {i} of the story</p>" for i in range(200)) + terms + "</body>"
    other = "<body>" + terms + "".join(f"<pre>Entry {i}</pre>" for i in range(200)) + "</body>"
    assert pages.main_text(page, [other]) == "\n".join(f"Line {i} of the story" for i in range(200))
