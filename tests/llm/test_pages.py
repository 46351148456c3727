"""Main text of pages, and web archives."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from terrace.llm.page_text import main_text, page_blocks
from terrace.llm.web_archive import merged, read_index, write_archives

PAGES = "page_id long, url string, html string, text string"


def texts(html: str | None) -> list[str]:
    return page_blocks(html)[0]


def test_only_the_article_remains():
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body class='has-sidebar'><nav>menu</nav><header>site</header>"
        "<article><header><h1>Title &amp; more</h1></header><p>a <b>b</b>\n c<br>d<p>e<script>if (1 < 2) '</p>'</script>"
        "<div class='share-box'>s</div><form>f</form></article><div class='comments'><p>c</p></div><footer>&copy;</footer></body>"
    )
    assert texts(page) == ["Title & more", "a b c d", "e"]
    assert texts("<div id=menu>x</div><h2>A</h2>b<ul><li>1<li>2</ul>") == ["A", "b", "1", "2"]
    assert texts(None) == texts("") == texts("<p> \n</p>") == [] and texts("a < b &am") == ["a < b &am"]


def test_names_of_layouts_do_not_cost_the_text():
    story = "<article><p>story</p><div class='ad-slot'>ad</div></article>"
    for name in ("layout has-sidebar", "no-sidebar", "widget", "sidebar"):
        assert texts(f"<div class='{name}'><div>{story}</div></div>") == ["story"]
        assert texts(f"<div class='{name}'><main>{story}</main></div>") == ["story"]
    assert texts("<div class='no-sidebar ad-free'><p>story</p><div class='left-sidebar'>side</div><ul id='site-nav'><li>x</ul></div>") == ["story"]
    assert texts(f"{story}<div id='comments'><article class='comment-body'>c</article><article>d</article></div>") == ["story"]


def test_what_a_host_repeats_is_deleted(spark):
    box = "<div><span>Read our</span> paper</div>"
    rows = [(i, f"http://A.example/{i}", f"<div>{box}<p>story {i} is long enough to outweigh it</p></div>", "clash") for i in range(12)]
    rows += [(50, "http://b.example/", rows[0][2], None), (None, None, None, None), (51, "no host", "<p>x", None), (51, "no host", "<p>x", None)]
    found = {r.page_id: r for r in main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found[3].text == "story 3 is long enough to outweigh it" and found[50].text == "Read our paper\n\nstory 0 is long enough to outweigh it"
    assert found[None].text == "" and found[51].n_chars == 1
    assert main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_a_box_on_a_few_pages_of_a_large_host_is_deleted(spark):
    box = "<div><span>Read our</span> paper</div>"
    story = "story {} is long enough to outweigh it"
    rows = [(i, f"http://a.example/{i}", f"<div>{box * (i < 12)}<p>{story.format(i)}</p></div>", None) for i in range(200)]
    rows += [(1000 + i, f"http://a.example/copy/{i}", f"<div><div>printed</div><p>{story.format('x')}</p></div>", None) for i in range(20)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert [found[i] for i in range(200)] == [story.format(i) for i in range(200)]
    assert found[1003] == f"printed\n\n{story.format('x')}"


def test_paragraphs_and_boxes_go_however_long_they_are(spark):
    promo = "<div><h3>Our paper</h3><p>Every week we send you all the news that you could ever want</p></div>"
    line = "<p>Subscribe to read more</p>"
    rows = [(i, f"http://a.example/{i}", f"<div>{promo}<p>story {i}</p></div>", None) for i in range(12)]
    rows += [(20 + i, f"http://a.example/{i}", f"<article><h1>News</h1><p>report {i}</p>{line}<ul><li>item {i}<li>Share</ul></article>", None) for i in range(12)]
    rows += [(40 + i, f"http://a.example/copy/{i}", "<article><h1>Moved</h1><p>one story</p><p>at many addresses</p></article>", None) for i in range(12)]
    rows += [(60, "http://a.example/empty", f"<article>{line}</article>", None)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert [found[i] for i in range(12)] == [f"story {i}" for i in range(12)]
    assert [found[20 + i] for i in range(12)] == [f"News\n\nreport {i}\n\nitem {i}" for i in range(12)]
    assert {found[40 + i] for i in range(12)} == {"Moved\n\none story\n\nat many addresses"}
    assert found[60] == "Subscribe to read more"


def test_what_all_hosts_say_stays_and_what_one_host_repeats_goes(spark):
    common, box = "<p>It was a fine day</p>", "<div><b>Our club</b><p>Join today</p></div>"
    page = "<article><p>tale {} of {}</p>{}{}</article>"
    rows = []
    for host, count in (("big", 300), ("small", 40), ("other", 40)):
        for i in range(count):
            rows.append((len(rows), f"http://{host}.example/{i}", page.format(i, host, common * (i % 3 == 0), box * (host == "big" and i % 5 == 0)), None))
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, PAGES)).collect()}
    for at, (_, url, html, _) in enumerate(rows):
        tale = html.split("<p>")[1].split("<")[0]
        assert found[at] == tale + "\n\nIt was a fine day" * ("fine" in html), url


def test_deleted_subtrees_equal_a_plain_count(spark):
    chance = random.Random(3)
    pieces = [f"<div><p>part {i}</p><i>more {i}</i></div>" for i in range(6)] + [f"<p>line {i}</p>" for i in range(6)]
    pages = [(f"h{chance.randint(0, 2)}", chance.choices(range(12), [9, 1, 5, 1, 1, 3, 9, 1, 5, 1, 1, 3], k=3)) for _ in range(150)]
    rows = [(i, f"http://{host}/", f"<p>page {i}</p>" + "".join(pieces[k] for k in held), None) for i, (host, held) in enumerate(pages)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, PAGES), least_pages=5, times=1.2).collect()}
    gone = 0
    for i, (host, held) in enumerate(pages):
        want = [f"page {i}"]
        for k in held:
            here = [k in other for name, other in pages if name == host]
            elsewhere = [k in other for name, other in pages if name != host]
            if sum(here) >= 5 and sum(here) / len(here) >= 1.2 * sum(elsewhere) / (len(elsewhere) + 5):
                gone += 1
            else:
                want += [f"part {k}", f"more {k}"] if k < 6 else [f"line {k - 6}"]
        assert found[i] == "\n\n".join(want)
    assert 0 < gone < 450


def test_names_of_side_matter_in_any_spelling():
    for name in ("user-comments", "reader-comments", "commentsSection", "gdpr-notice", "promoBox", "site-nav2"):
        assert texts(f"<p>story</p><div class='{name}'><p>aside</p></div>") == ["story"], name
    for name in ("has-comments", "ad-free", "comments-open", "story", "loadscreen"):
        assert texts(f"<div class='{name}'><p>story</p></div>") == ["story"], name


def test_deeply_nested_pages_parse_in_linear_time():
    assert len(texts("<div class=ad>" * 20000 + "<p>x" * 20000 + "<article>y")) == 1


def test_runs_merge_in_order():
    chance = random.Random(1)
    for k in range(12):
        runs = [sorted((chance.randint(0, 30), i) for _ in range(chance.randint(0, 9))) for i in range(k)]
        assert list(merged(runs)) == sorted(x for run in runs for x in run)


def test_archives_give_the_pages_back(spark, tmp_path):
    long, gap = "x" * 100, "a\r\n\r\nWARC/1.1\r\n\r\n" * 9
    rows = [(7, "http://b.example/\r\nX: y", long), (3, "http://www.a.example/2", long), (5, "http://a.example/1", long), (4, None, "short"), (2, "u", "short"), (9, "u", None), (8, "u", gap), (8, "u", gap), (None, "u", "é")]
    pages = spark.createDataFrame([(*row, "clash") for row in rows], PAGES).withColumnRenamed("text", "digest")
    write_archives(pages, str(tmp_path / "warc"), F.timestamp_seconds(F.col("page_id") * 60))
    found = read_index(spark, str(tmp_path / "warc")).collect()
    order = [(r.url_key, r.captured_at, r.page_id or -1) for r in found]
    assert order == sorted(order) and len(found) == len(rows)
    payloads = {i: (html or "").encode() for i, _, html in rows}
    for r in found:
        refers_to = 3 if r.page_id in (5, 7) else None
        assert (r.payload_bytes, r.payload_digest) == (len(payloads[r.page_id]), hashlib.sha256(payloads[r.page_id]).hexdigest())
        assert (r.record_type, r.refers_to) == ("revisit" if refers_to else "response", refers_to)
    write_archives(pages.limit(0), str(tmp_path / "none"))
    assert read_index(spark, str(tmp_path / "none")).count() == 0
