"""URL verdicts, main text and archive audits on small pages."""

import random
import time

import pytest
from pyspark.sql import functions as F

from postpulse.llm import fixity, html_text, url_filter

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("exact.org", "/page", "block")]
URLS = ["http://a.net/x", "https://www.EXAMPLE.net/en/1?q", "http://example.net/end", "http://example.com/de", "http://example.com/de/",
        "http://x.example.com/de/1#t", "http://notexample.com/de/1", "http://b.org/fr/", "http://org/fr/x", "http://a.net", "http://a.net?x=/",
        "no scheme/net/", None, "", "://net/", "http://a.net:80/", "http://exact.org/page", "http://exact.org/page/2", "http://exact.org/pages",
        "x://y://net/", "http://É.net/", "http://a..net//", "http://a.net/\nb", "http://" + "a." * 3000 + "net/" + "b/" * 3000]


def plain_verdict(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([i for i in (rest.find(c) for c in "/?#") if i >= 0], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fitting = [(len(h), len(p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h))
               and (path.startswith(p) if p.endswith("/") else path == p)]
    return (host, path, *max(fitting)[2:]) if fitting else (host, path, None, "allow")


def test_urls_are_judged_as_by_trying_every_rule(spark):
    rows = [(i, url, "clash") for i, url in enumerate(URLS + URLS[:3])]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string").repartition(3)
    rules = spark.createDataFrame([*RULES, (None, "/", "block"), ("net", None, "block")], "host string, path string, verdict string")
    found = url_filter.judge_urls(pages, rules)
    assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert got == {i: plain_verdict(url) for i, url, _ in rows}
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_a_long_list_gives_the_same_verdicts_as_a_plain_join(spark):
    listed = spark.range(5000).select(F.concat(F.lit("h"), "id", F.lit(".com")).alias("host"), F.lit("/").alias("path"),
                                      F.lit("block").alias("verdict"))
    pages = spark.range(20_000).select("id", F.concat(F.lit("http://h"), "id", F.lit(".com/a")).alias("url"))
    found = url_filter.judge_urls(pages, listed)
    assert found.where("verdict = 'block'").count() == 5000
    assert found.where("(verdict = 'block') != (id < 5000)").isEmpty()


STORY = ["A headline", "The first paragraph of the story goes on for quite a while, as such paragraphs do.", "Short one.",
         "Fish & chips cost more than 5 < 6 pounds, said a person who had bought both of them.",
         "The last paragraph is again a long one, so that the ratio of text to tags stays high until here."]
BODY = """<h1>A headline</h1><p>The first <b>paragraph</b> of the\n story goes on for quite a&nbsp;while, as such paragraphs do.
<p>Short one.<p>Fish &amp; chips cost more than 5 &lt; 6 pounds, said a person who had <a href=x>bought</a> both of<br>them.</p>
<script>var t = "</p><p>not text";</script><!-- <p>nor this</p> --><div class="ad-box ad">Buy this now, it is the best thing ever made.</div>
<p>The last paragraph is again a long one, so that the ratio of text to tags stays high until here.</p>"""
AROUND = """<html><head><title>T</title><style>p{{}}</style></head><body><header><p>Site name and a long slogan that nobody reads at all</p></header>
<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><div id="cookie-notice">We use cookies for things you do not want.</div>
{}<aside>Other stories that you may like to read some day</aside><form><p>Your mail address please</p><input></form>
<section class="comments"><p>A reader says that this is all wrong and that they know better.</p></section>
<footer>&copy; the owners of this page, all rights reserved</footer></body></html>"""


@pytest.mark.parametrize("page", [AROUND.format(f"<article>{BODY}</article>"), AROUND.format(f"<main>{BODY}</main>"),
                                  AROUND.format(f'<div class="content">{BODY}</div>')])
def test_main_text_leaves_out_what_is_around_it(page):
    assert html_text.main_text(page) == "\n\n".join(STORY)


LONG = "<p>" + "One of the many sentences of a long paragraph stands here. " * 5 + "</p>"


@pytest.mark.parametrize("page, kept", [
    (f'<div class="content has-sidebar"><article><h1>Title</h1>{LONG}</article></div>', "Title"),
    (f'<div id="page" class="no-sidebar"><p>Lead</p>{LONG}</div>', "Lead"),
    (f'<div class="widget"><main><h1>Title</h1>{LONG}</main></div>', "Title"),
    (f'<form id="all"><div class="notice"><h1>Title</h1>{LONG}</div></form>', "Title"),
    (f'<article class="post no-comments">{LONG}<section id="related-work"><p>Earlier work</p></section></article>', "Earlier work"),
    (f'<article>{LONG}<section id="sharing"><h2>Sharing</h2></section><h2 id="header-files">Header files</h2></article>', "Sharing\n\nHeader files"),
])
def test_names_never_hide_the_content(page, kept):
    text = html_text.main_text(page)
    assert kept in text and "many sentences" in text


def test_a_long_discussion_does_not_replace_a_short_article():
    page = f'<main><article><h1>Title</h1><p>Short.</p></article><div id="comments">{LONG * 9}</div></main>'
    assert html_text.main_text(page) == "Title\n\nShort."


def test_title_and_lead_beside_the_longest_block_stay():
    page = f"<body><ul><li><a href=/a>Home</a></ul><div class=post><h1>Title</h1><p>Lead</p><div class=entry>{LONG * 20}</div></div>"
    assert html_text.main_text(page).startswith("Title\n\nLead\n\nOne of") and html_text.main_text(page).count("\n\n") == 21


@pytest.mark.parametrize("head", ['<script>var a = "<!--";</script>', "<script><!-- run();</script>", '<meta name="x" content="<!--">'])
def test_comment_marks_in_scripts_and_attributes_cut_nothing(head):
    assert html_text.main_text(f"<head>{head}</head><article><p>One two three.</p><p>Four.</p></article>") == "One two three.\n\nFour."
    assert html_text.main_text(f"<head>{head}</head><article><p>One two three.</p><a title='cut > of") == "One two three."


UNNAMED = f"""<body><div class=a><a href=/1>Home</a> <a href=/2>News</a></div><div class=b><p>Sign in</p><p>Help</p><p>Shop</p><p>Map</p></div>
<div class=c><h1>Title</h1><p>Lead</p>{LONG * 4}<div><p>Short.</p></div>{LONG * 2}</div>
<div class=d><p>Terms</p><p>Owners</p><p>Jobs</p><p>Press</p></div></body>"""


def test_smoothed_ratios_choose_the_regions_of_a_page_without_telling_names(monkeypatch):
    text = html_text.main_text(UNNAMED).split("\n\n")
    assert text[:2] == ["Title", "Lead"] and "Short." in text and len(text) == 9
    monkeypatch.setattr(html_text, "upper_cluster", lambda ratios: ratios > 0)
    assert {"Sign in", "Press"} < set(html_text.main_text(UNNAMED).split("\n\n"))


def test_a_page_with_an_empty_article_has_no_text():
    assert html_text.main_text(AROUND.format('<div class="ad">Buy this now.</div><article></article>')) == ""


@pytest.mark.parametrize("start", ["<section><p>word ", "<article><p>word ", "<div class=ad><span>word ", "<header><form><b>a "])
def test_deeply_nested_pages_take_linear_time(start):
    def seconds(depth):
        began = time.process_time()
        html_text.main_text(start * depth)
        return time.process_time() - began

    assert seconds(16_000) < 10 * max(seconds(4_000), 0.05)


def test_main_text_of_odd_pages():
    assert [html_text.main_text(x) for x in (None, "", " \n", "<p></p>", "<nav>a</nav>")] == [""] * 5
    assert html_text.main_text("just text") == "just text"
    assert html_text.main_text("<article><p>One two three.</p><p>Cut off in a ta</p") == "One two three.\n\nCut off in a ta"
    assert html_text.main_text("<article><p>One two three.<!-- cut <p>off") == "One two three."
    assert len(html_text.main_text("<div><p>" * 3000 + "word " * 100_000)) == 499_999


def test_main_text_column(spark):
    rows = spark.createDataFrame([(1, None), (2, "<p>a  b")], "page_id long, html string")
    assert [r[0] for r in rows.orderBy("page_id").select(html_text.extract_main_text(F.col("html"))).collect()] == ["", "a b"]


def test_audit_finds_exactly_the_damaged_records(spark):
    r = random.Random(4)
    rows = [(f"f{f}", 1000 * i, bytes(r.choices(range(256), k=50))) for f in range(6) for i in range(700 * (f % 3) + 1)]
    damage, copies = {}, []
    for file, offset, record in rows:
        kind = "changed missing added".split()[r.randrange(3)] if r.random() < 0.01 and file != "f2" else None
        if kind == "added":
            copies.append((file, offset + 1, b"new"))
            damage[file, offset + 1] = kind
        elif kind:
            damage[file, offset] = kind
        if kind != "missing":
            copies.append((file, offset, record[::-1] + b"!" if kind == "changed" else record))
    copies.append(("only here", 10 ** 9, None))
    damage["only here", 10 ** 9] = "added"
    schema = "file string, offset long, record binary"
    ours, theirs = spark.createDataFrame(rows, schema).repartition(4), spark.createDataFrame(copies, schema).repartition(3)
    assert {(x.file, x.offset): x.damage for x in fixity.audit_copies(ours, theirs, 4096).collect()} == damage
    assert fixity.audit_copies(ours, ours, 4096).count() == 0
    assert fixity.audit_copies(ours.limit(0), ours.limit(0)).count() == 0


def test_audit_reports_a_lost_record_once(spark):
    rows = [("f", i, f"record {i} ".encode() * 9) for i in range(50)]
    schema = "file string, record_id long, record binary"
    ours = spark.createDataFrame(rows, schema).repartition(3)
    copy = [r for r in rows if r[1] != 10]
    copy[30] = (*copy[30][:2], b"another length")
    found = fixity.audit_copies(ours, spark.createDataFrame(copy, schema).repartition(2), 256).collect()
    at = [sum(len(r[2]) for r in rows[:i]) for i in (10, 31)]
    assert sorted((x.offset, x.damage) for x in found) == [(at[0], "missing"), (at[1], "changed")]


def test_warc_record_has_its_length(spark):
    row = spark.createDataFrame([("http://a/", "é" * 3, 7), (None, None, None)], "url string, html string, id long")
    first, empty = (bytes(r[0]) for r in row.select(fixity.warc_record(F.col("url"), F.col("html"), F.col("id"))).collect())
    assert b"Content-Length: 6\r\n\r\n" + "ééé".encode() + b"\r\n\r\n" in first and first.startswith(b"WARC/1.1\r\n")
    assert b"Content-Length: 0\r\n\r\n\r\n\r\n" in empty
