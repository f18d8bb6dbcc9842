"""Wrappers and main texts of made-up pages."""

from __future__ import annotations

import json
import time

from starsift.llm import html_wrappers as hw


def page(title, paragraphs, notes=()):
    body = "".join(f"<p>{p}" for p in paragraphs)
    notes = "".join(f"<div class='comment'><p>{n}</p></div>" for n in notes)
    return (f'<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style><script>var t="</p>";</script></head>'
            f'<body><nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- <p>x --><div class="ad">Buy</div>'
            f'<article><h1>{title}</h1>{body}</article>{notes}<footer>&copy; me</footer></body></html>')


def test_main_text(spark):
    rows = [(1, "https://a.example/1", page("T &amp; U", ["One  <b>two</b>\n three&#33;<br>", "&lt;b&gt;"])),
            (2, "https://A.example:80/2", page("Second", ["x" * 300_000], ["nice", "bad"])),
            (3, None, None), (4, "nonsense", ""), (5, "https://a.example/5", "no tags at all"),
            (6, "https://b.example/", "<p>broken <a href='x"), (1, "https://a.example/1", page("T &amp; U", ["One"]))]
    got = hw.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = sorted((r.page_id, r.text) for r in got)
    assert texts == [(1, "T & U\nOne"), (1, "T & U\nOne two three!\n<b>"), (2, "Second\n" + "x" * 300_000), (3, ""),
                     (4, ""), (5, "no tags at all"), (6, "broken <a href='x")]
    assert all(r.n_chars == len(r.text) for r in got)


def test_hosts_without_marked_articles(spark):
    html = lambda i: (f"<body><div class=top>Our daily paper</div><div class=list><a>Link number {i}</a></div>"
                      f"<div class=x><p>Story {i}</p><p>goes on {i * i}</p></div></body>")
    rows = [(i, f"http://c.example/{i}", html(i)) for i in range(5)]
    got = hw.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i}\ngoes on {i * i}" for i in range(5)}


def texts(spark, pages, host="d.example"):
    rows = [(i, f"http://{host}/{i}", html) for i, html in enumerate(pages)]
    got = hw.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got)]


def test_names_of_outer_containers_do_not_hide_a_page(spark):
    story = lambda i: f"Story {i} is long enough to be most of what the page says."
    html = lambda i: (f'<body class="single has-sidebar"><div id="page" class="header-fixed"><article class="no-comments">'
                      f"<p>{story(i)}</p><div class=share>Tell {i} friends</div></article></div></body>")
    assert texts(spark, map(html, range(4))) == [story(i) for i in range(4)]


def test_pages_without_marked_articles_beside_marked_ones(spark):
    pages = [f"<body><article><p>Marked {i}</p></article></body>" for i in range(3)]
    pages += [f"<body><div class=old><p>Plain {i}</p></div></body>" for i in range(3)]
    want = [f"Marked {i}" for i in range(3)] + [f"Plain {i}" for i in range(3)]
    assert texts(spark, pages) == texts(spark, pages, host="") == want


def test_ids_of_single_pages(spark):
    html = lambda i: (f"<body><div class=date>Day {i}</div><div id='post-{i}' class='post-{i} post tag-t{'x' * i}'>"
                      f"<section id='{'abcde'[i]}-history'>Story {i}</section></div></body>")
    assert texts(spark, map(html, range(5))) == [f"Day {i}\nStory {i}" for i in range(5)]
    assert len({str(hw.shape([b.path for b in hw.read_blocks(html(i))])) for i in range(5)}) == 1
    once = [f"<body><div class=date>Day {i}</div><div class={'abcde'[i]}>Story {i}</div></body>" for i in range(5)]
    assert texts(spark, once) == [f"Day {i}\nStory {i}" for i in range(5)]


def test_shared_headings_stay_and_fixed_containers_go(spark):
    html = lambda i: (f"<body><article><h1>Cake {i}</h1><section><h2>Ingredients</h2><ul><li>{i} eggs</li></ul></section>"
                      f"<div class=box><p>Read us every day.</p></div><h2>Method</h2><p>Bake {i} minutes.</p><p>Enjoy!</p></article></body>")
    want = [f"Cake {i}\nIngredients\n{i} eggs\nMethod\nBake {i} minutes.\nEnjoy!" for i in range(4)]
    assert texts(spark, map(html, range(4))) == want
    # On copies of one page nothing can be told apart, so all of it stays.
    assert texts(spark, [html(1)] * 4) == [want[1].replace("Method", "Read us every day.\nMethod")] * 4


def test_damaged_pages_take_time_in_proportion():
    for html in ('<a "' * 250_000, '<a title="x>' * 90_000, "<select>" * 120_000, "</ul>" + "<div>" * 100_000 + "</ul>" * 100_000,
                 "<!" * 500_000, '<div class="' * 80_000 + ">"):
        start = time.process_time()
        hw.read_blocks(html)
        assert time.process_time() - start < 20


def test_unclosed_quotes_and_comments():
    read = lambda html: [b.text for b in hw.read_blocks(html)]
    assert read('<p title="a>b">one</p><p title="x>two</p><p>three</p>') == ["one", "two", "three"]
    assert read("<p>one</p><!-- <p>two</p>") == ["one"]
    assert read("1 < 2 <b>and</b> 3 > 2") == ["1 < 2 and 3 > 2"]


def test_wrapper_has_optional_and_repeated_groups():
    one = json.dumps(hw.shape(["body/nav", "body/article", "body/article", "body/footer"]))
    two = json.dumps(hw.shape(["body/article", "body/div.c", "body/div.c", "body/footer"]))
    (body,) = json.loads(hw.merge_shapes([one, two]))
    assert [(name, repeated, optional) for name, repeated, optional, _ in body[3]] == [
        ("nav", False, True), ("article", False, False), ("div.c", False, True), ("footer", False, False)]
    assert body[3][1][3] == [["#", True, False, []]]
    assert hw.slots([body]) == {"body/nav", "body/article", "body/div.c", "body/footer"}


def test_empty_table(spark):
    assert hw.main_texts(spark.createDataFrame([], "page_id long, url string, html string, text string")).count() == 0
