"""Main texts of made-up pages."""

from __future__ import annotations

import random

from mrrkit.llm.webpages import extract_text, page_blocks, shared_lines

FRAME = """<!DOCTYPE html><head><title>T</title><style>p{{}}</style><script>var t="<p>no</p>";</script></head><body>
<nav><ul><li>Menu</li></ul></nav><div class="top ad">Buy</div>{}<footer>&copy; us</footer></body></html>"""


def test_article_blocks():
    page = FRAME.format(
        '<article><header><h1>A &amp; B</h1></header><p><b>One  \n two<br>three<p>caf&eacute; &lt;x&gt;</p><!-- <p>no</p> -->'
        '<form>Mail</form><p class="notice">Note</p><a href="a>b">li</a>nk<div id="comments"><p>First!</p></div></article><p>Out</p>'
    )
    assert [t for t, _ in page_blocks(page)] == ["A & B", "One two three", "café <x>", "link"]
    assert [t for t, _ in page_blocks("<p>open <i>end")] == ["open end"]
    assert page_blocks(None) == page_blocks("") == page_blocks("<script>x") == []


def test_names_of_whole_pages_and_parts_of_names_set_nothing_apart():
    page = '<html class="cookies"><body class="no-sidebar header"><{0} class="post has-comments related"><div class="no-sidebar"><p class="ad-free">Text</p></div>{1}</{0}></body></html>'
    aside = '<div class="box sidebar"><p>Aside</p></div><div id="related_posts"><p>More</p></div>'
    for name in ("article", "main"):
        assert page_blocks(page.format(name, aside)) == [("Text", True)]


def test_longest_common_subsequence():
    def length(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0, *row][:1] + _next(row, x, b)
        return row[-1]

    def _next(row, x, b):
        out = [0]
        for j, y in enumerate(b):
            out.append(row[j] + 1 if x == y else max(row[j + 1], out[-1]))
        return out[1:]

    rng = random.Random(0)
    for _ in range(300):
        a, b = ([rng.choice("abcde") for _ in range(rng.randrange(12))] for _ in range(2))
        shared = [a[i] for i in sorted(shared_lines(a, b))]
        rest = iter(b)
        assert all(x in rest for x in shared) and len(shared) == length(a, b)


def test_lines_that_a_site_repeats_go(spark):
    body = "<div><p>Welcome to the site</p><p>{}</p><p>Write to us</p></div>"
    own = [f"Story {i} has words of its own, so it is the longer part. " * 2 for i in range(4)]
    pages = [(i, f"http://a.org/news/{i}", FRAME.format(body.format(own[i]))) for i in range(3)]
    pages += [(3, "http://b.org/x", FRAME.format(body.format(own[3]))), (4, None, None), (5, "http://a.org/", ""), (5, "http://a.org/", "")]
    rows = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in rows}
    assert len(rows) == 7 and all(r.n_chars == len(r.text) for r in rows)
    assert [texts[i] for i in range(3)] == [t.strip() for t in own[:3]]
    assert texts[3] == f"Welcome to the site\n{own[3].strip()}\nWrite to us" and texts[4] == texts[5] == ""
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string, text string")).count() == 0


def test_copies_and_short_texts_lose_the_frame_too(spark):
    frame = [f"This sentence number {i} stands on each page of the site" for i in range(5)]
    texts = ["Same text"] * 4 + ["Short", "Brief", "Terse", "Near copy of a longer text\nseen once", "Near copy of a longer text\nseen twice"]
    texts += ["Near copy of a longer text\nseen again", "Last", "Extra", "Final"]
    pages = [(i, f"http://a.org/{i:02}", "".join(f"<p>{p}" for p in [*frame, *t.split("\n"), "Imprint"])) for i, t in enumerate(texts)]
    rows = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert [r.text for r in sorted(rows)] == texts


def test_articles_lose_what_the_site_repeats_around_their_text(spark):
    site = "<article><p>Read us daily</p><h1>Dish {0}</h1><h2>Method</h2><p>{1}</p><p>Subscribe now</p></article>"
    own = [f"Recipe {i} has steps that no other page of the site has" for i in range(4)]
    pages = [(i, f"http://a.org/{i}", site.format(i, t)) for i, t in enumerate(own)]
    # Versions of one article share nearly all lines, which are its text.
    story = "<main><h1>Story</h1><p>All versions tell the same long story</p><p>Version {}</p></main>"
    pages += [(i, f"http://b.org/{i}", story.format(i)) for i in range(4, 8)]
    rows = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in rows}
    assert [texts[i] for i in range(4)] == [f"Dish {i}\nMethod\n{t}" for i, t in enumerate(own)]
    assert [texts[i] for i in range(4, 8)] == [f"Story\nAll versions tell the same long story\nVersion {i}" for i in range(4, 8)]
