"""Page extraction, decontamination, quotation linking and the whole pipeline on small rows."""

from __future__ import annotations

import random
import time
from collections import Counter

import pytest

from nextitem.llm import decontamination, pages, quotations

QUESTION = "which river flows through the old town before it reaches the northern harbour and the sea"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<nav>menu</nav><div class="ad">buy</div><article><h1>A &amp; B</h1><p><b>bold  x<br><p>two<ul><li>one<li>2</ul></article><footer>f', "A & B\nbold x\ntwo\none\n2"),
        ('<main><p>kept</p><section id="comments"><p>reader</p></section><form>f</form></main><p>outside', "kept"),
        ('<p>a<p>b</p>c<script>"<p>"</script> d <a href="x>y">l</a>', "a\nb\nc d l"),
        ("<style>p{}</style><!-- x --><aside>s</aside>", ""),
        ("5 &lt; 6 < 7", "5 < 6 < 7"),
        ("</div><td>stray", "stray"),
        ('<div class="post has-sidebar"><p>story</p></div><div class="no-comments"><p>more</p></div><div class="elementor-widget">end</div><div class="site-footer">f</div>', "story\nmore\nend"),
        ("<form><nav>menu</nav><div><p>a long story</p></div></form>", "a long story"),
        ('<div class="widget"><aside><article><p>a long story</p></article></aside></div><p>short', "a long story"),
        ('<p>a long story</p><div id="comments"><article>reader</article></div>', "a long story"),
        ("<header><h1>Site</h1></header><main><header>slogan</header><p>story</p></main>", "story"),
        ("<header>Site</header><article><header><h1>Title</h1></header><p>story</p></article>", "Title\nstory"),
        ('<div class="site-header">Site</div><div id="masthead">Daily</div><p>story', "story"),
        ("<p>Call us.</p><form><label>Your name and all that you want to tell us</label><p>We answer soon</p><input></form>", "Call us."),
        ('<article><p>story</p><div class="comments-list">reader</div><div class="cookie-banner-wrap">ok?</div></article>', "story"),
        ('<div class="sidebar"><article>short</article></div><div>text outside</div>', "text outside"),
        ("<p>a<!-- never closed > b", "a"),
        ("<p>a<script>x > y", "a"),
        ("<p>a</p> b <!-- c", "a\nb"),
        ("<p>a <b c", "a <b c"),
        ("<ul><li>1<ul><li>2<li>3</ul><li>4</ul><table><tr><td>5<td>6<tr><td>7</table>", "1\n2\n3\n4\n5\n6\n7"),
    ],
)
def test_main_text(html, text):
    assert pages.main_text(html, set()) == text


@pytest.mark.parametrize("part", ["<a ", '<a "', "</i>", "<b>", "<li><b>", "<p><i></li>", "<form><nav>", "<!--", "<script>"])
def test_long_broken_pages_take_linear_time(part):
    start = time.process_time()
    pages.main_text("<div><ul><li><ul>" + "<b>" * 50_000 + part * (1_000_000 // len(part)), {1})
    assert time.process_time() - start < 30


def test_templates_match_a_plain_count(spark):
    """Every block of a site on at least five pages and a tenth of them goes, also inside articles."""
    draw = random.Random(6)
    notes = [f"note {i}" for i in range(30)]
    chosen = [[n for i, n in enumerate(notes) if draw.random() < i / 60] for _ in range(80)]
    page = lambda i, found: f"<article><p>story {i}</p><p>shared line</p>" + "".join(f"<div>{n}</div>" for n in found) + "</article>"
    table = spark.createDataFrame([(i, f"http://a.example/{i}", page(i, found)) for i, found in enumerate(chosen)], "page_id int, url string, html string")
    count = Counter(n for found in chosen for n in found)
    expected = {i: "\n".join([f"story {i}", "shared line", *[n for n in found if count[n] < 8]]) for i, found in enumerate(chosen)}
    assert {r.page_id: r.text for r in pages.extract_text(table).collect()} == expected
    assert min(count.values()) < 8 < max(count.values())


def test_site_templates_are_removed(spark):
    body = lambda i: f"<body><div><p>Welcome to our site</p></div><p>story number {i}</p></body>"
    rows = [(i, f"http://A.example/{i}", body(i), "x") for i in range(8)]
    rows += [(8, "http://b.example", body(8), "x"), (9, None, None, None), (10, "no host", "", "x"), (10, "no host", "", "x")]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, host string")
    got = {r.page_id: r.text for r in pages.extract_text(table).collect()}
    assert got == {**{i: f"story number {i}" for i in range(8)}, 8: "Welcome to our site\nstory number 8", 9: "", 10: ""}
    assert pages.extract_text(table.limit(0)).count() == 0


def test_section_menus_inside_main_are_removed(spark):
    page = lambda i, menu: f'<main><div class="x"><p>{menu}</p></div><p>story {i} from <a>Rome</a></p></main>'
    rows = [(i, f"http://a.example/sport/{i}", page(i, "Results and tables")) for i in range(6)]
    rows += [(i, f"http://a.example/news/{i}", page(i, f"day {i}")) for i in range(6, 90)]
    rows += [(i, f"http://a.example/same/{i}", page(0, "one page with many addresses")) for i in range(90, 100)]
    got = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert [got[i] for i in range(6)] == [f"story {i} from Rome" for i in range(6)]
    assert got[6] == "day 6\nstory 6 from Rome" and got[90] == "one page with many addresses\nstory 0 from Rome"


def test_test_items_are_found_in_long_texts(spark):
    filler = " ".join(f"word{i}" for i in range(3000))
    docs = [
        (1, f"{filler} {QUESTION.upper()}! {filler}"), (2, filler), (3, None), (4, ""), (5, " ".join(sorted(QUESTION.split()))),
        (6, QUESTION.replace("which", "what")), (7, f"{QUESTION} The answer is blue."), (7, f"{QUESTION} The answer is blue."),
    ]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    items = spark.createDataFrame([(1, QUESTION, "blue"), (2, None, None), (3, "", "x")], "item_id bigint, text string, answer string")
    assert sorted(r.id for r in decontamination.contaminated(docs, items).collect()) == [1, 6, 7, 7]
    assert sorted(r.id for r in decontamination.contaminated(docs, items, answer_col="answer").collect()) == [7, 7]
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_quotations_are_linked_and_removed(spark):
    # Turns made up for the test.
    rows = [
        (1, 0, "user", "How are you?\nTell me.", 0),
        (1, 1, "assistant", "> How  are you?\n> tell me.\n\nFine.", 0),
        (1, 2, "user", "> > How are you?\n> > Tell me.\n> Fine.\nGood.\nBye.", 0),
        (1, 3, "user", ">> How are you?\n>> Tell me.\n> lost message\nLate answer", 0),
        (2, 0, "user", "> quotes nothing known\nhello", 0),
        (2, 1, None, None, 0),
        (2, None, "user", "> hello\nno turn", 0),
        (None, 0, "user", "alone", 0),
        (None, 1, "user", "> alone\nanswer", 0),
        (None, 1, "user", "> alone\nanswer", 0),
    ]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, name int")
    got = sorted(((r.conv_id, r.turn, r.answers, r.thread, r.depth, r.text) for r in quotations.link_quotations(messages).collect()), key=str)
    assert got == sorted(
        [
            (1, 0, None, 0, 0, "How are you?\nTell me."), (1, 1, 0, 0, 1, "Fine."), (1, 2, 1, 0, 2, "Good.\nBye."), (1, 3, 0, 0, 1, "Late answer"),
            (2, 0, None, 0, 0, "hello"), (2, 1, None, 1, 0, ""), (2, None, None, None, 0, "no turn"),
            (None, 0, None, 0, 0, "alone"), (None, 1, 0, 0, 1, "answer"), (None, 1, 0, 0, 1, "answer"),
        ],
        key=str,
    )
    assert quotations.link_quotations(messages.limit(0)).count() == 0


def test_parts_of_messages_are_linked(spark):
    # Turns made up for the test: a partial quote, answers between quotes, and quotes of such answers.
    rows = [
        (1, 0, "user", "Hello all.\n\nWhere is the key?\n\nWho has the map?"),
        (1, 1, "user", "Hello all.\n\nI found\na coin."),
        (1, 2, "user", "> Who has the map?\nI do."),
        (1, 3, "user", "> Where is the key?\n\nIn the drawer.\n\n> Who has the map?\n\nAsk Kim."),
        (1, 4, "user", "> > Where is the key?\n> In the drawer.\n> > Who has the map?\n> Ask Kim.\nThanks."),
        (1, 5, "user", "> Hello all.\n\n> I found a coin.\n\nWhere?"),
    ]
    threads = quotations.link_quotations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    assert {r.turn: r.answers for r in threads.collect()} == {0: None, 1: None, 2: 0, 3: 0, 4: 3, 5: 1}


@pytest.mark.parametrize("block", [1, 5, 1 << 14])
def test_quotes_link_to_the_latest_earlier_original(spark, block):
    """Against a plain scan, with texts that are written and quoted again and again."""
    draw = random.Random(8)
    written = sorted({(draw.choice([1, 2, None]), draw.randrange(40), draw.randrange(4)) for _ in range(60)}, key=str)
    quoted = [(draw.choice([1, 2, None]), draw.randrange(45), draw.randrange(5), n) for n in range(90)]
    expected = []
    for conv, turn, name, size in quoted:
        turns = [t for c, t, n in written if c == conv and n == name and t < turn]
        expected += [(conv, turn, name, size, max(turns))] if turns else []
    quotes = spark.createDataFrame(quoted, "conv bigint, turn int, name bigint, size int")
    texts = spark.createDataFrame(written + written[:9], "conv bigint, turn int, name bigint")
    got = quotations.latest_originals(quotes, texts, block).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str) and len(expected) > 40


def test_a_repeated_answer_is_linked_where_it_was_last_given(spark):
    # Turns made up for the test.
    rows = [(1, 0, "user", "Hello."), (1, 3, "user", "Thanks."), (1, 7, "user", "Thanks."), (1, 8, "user", "> Thanks.\nAny time."), (1, 9, "user", "Thanks."), (1, 5, "user", "> Thanks.\nSure.")]
    threads = quotations.link_quotations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    assert {r.turn: r.answers for r in threads.collect() if r.answers is not None} == {8: 7, 5: 3}


def test_long_threads_get_their_depth(spark):
    rows = [(1, i, "user", f"> line {i - 1}\nline {i}" if i else "line 0") for i in range(100)]
    threads = quotations.link_quotations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    assert sorted((r.turn, r.thread, r.depth) for r in threads.collect()) == [(i, 0, i) for i in range(100)]
