"""Page text and web archives. All pages are made up for the tests."""

import base64
import hashlib
import random

from cumulus.llm.html_text import blocks, content_of, extract_text
from cumulus.llm.warc import LoserTree, index_archives, open_folder, read_members, url_key, write_archives

SCHEMA = "page_id long, url string, html string, main_text string"
FURNISHED = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href=x>Home</a></ul></nav><!-- note --><div class="ad">Buy now</div><div id=cookie-notice>We use cookies</div>
<article><h1>A &amp; B</h1><p><b>First&nbsp;line
 goes  on<br>here<p>Second &lt;p&gt; caf&eacute; &#233;</p><form><input value=x>Name</form>
<ul><li>one<li>two</ul><aside>More</aside><section class="comments"><p>I disagree</p></section></article>
<footer>&copy; site</footer></body></html>"""


def texts(spark, rows, **options):
    return {r.page_id: r.main_text for r in extract_text(spark.createDataFrame(rows, SCHEMA), **options).collect()}


def test_only_the_article_is_left(spark):
    rows = [(1, "http://a.example/1", FURNISHED, "x"), (2, None, None, None), (3, "", "", None), (4, "http://a.example/4", "<p>cut &am", None),
            (5, "http://a.example/5", "plain text", None)]
    assert texts(spark, rows) == {1: "A & B\nFirst line goes on here\nSecond <p> café é\none\ntwo", 2: "", 3: "", 4: "cut &am", 5: "plain text"}
    assert texts(spark, []) == {}


def test_recurring_subtrees_of_a_host_go_and_repeated_paragraphs_of_articles_stay(spark):
    """Nothing on these pages says what it is; only counting per host can tell."""
    chrome = "<div><a href=/>Start</a> <a href=/all>All</a></div>"
    page = lambda i: f"<body>{chrome}<div><p>Story {i} is told here at some length.</p><p>It ends well, as all of them do.</p></div><div>Imprint</div></body>"
    same = "<body><article><div><p>Breaking.</p></div><p>The same words every day, again and again.</p><p>Number %d.</p></article></body>"
    rows = [(i, f"http://one.example/{i}", page(i), None) for i in range(20)]
    rows += [(100 + i, f"http://two.example/{i}", same % i, None) for i in range(20)]
    rows += [(200, "http://three.example/", page(200), None)]
    found = texts(spark, rows, min_pages=5)
    assert found[3] == "Story 3 is told here at some length."
    assert found[104] == "The same words every day, again and again.\nNumber 4."
    assert found[200] == "Start All\nStory 200 is told here at some length.\nIt ends well, as all of them do.\nImprint"


def test_wrappers_named_like_furniture_keep_the_page():
    text = lambda page: "\n".join(blocks(content_of(page)))
    story, advert = "<article><h1>Tide</h1><p>The water came at noon.</p></article>", "<div class=ad>Buy a boat</div>"
    for wrapper in ('<form id="aspnetForm">', '<div class="layout has-sidebar">', '<div id="page" class="no-banner">', "<div role=form>"):
        end = f"</{wrapper[1:5].strip()}>"
        assert text(f"<body>{wrapper}{advert}{story}{end}</body>") == "Tide\nThe water came at noon."
        assert text(f"<body>{wrapper}{advert}<p>The water came at noon.</p>{end}</body>") == "The water came at noon."
    comments = "<section class=comments>" + "<article><p>I was there and saw it too.</p></article>" * 5 + "</section>"
    assert text(f"<div class=has-sidebar>{story}{comments}</div>") == text(story + comments) == "Tide\nThe water came at noon."
    related = "<div class=related-posts><article>Ebb</article></div>"
    assert text(f"<div><p>The water came at noon.</p></div>{related}") == "The water came at noon."


def test_pages_as_authors_write_them_keep_their_story():
    text = lambda page: "\n".join(blocks(content_of(page)))
    story = "<p>The ferry left late.</p><p>Nobody minded, for the sun was out and the coffee was good.</p>"
    told = "The ferry left late.\nNobody minded, for the sun was out and the coffee was good."
    for start in ("<head><title>Ferry</title><meta charset=utf-8>", "<title>Ferry</title>", "<html><head><style>p{}</style><title>Ferry</title><body>"):
        assert text(start + story) == text(f"{start}<article>{story}</article>") == told
    assert text("<head><title>Ferry</title>Late again") == "Late again"
    for measured in (True, False):
        beside = content_of(f"<main>{story}<article><p>Read on</p></article></main>", measured)
        assert "\n".join(blocks(beside)) == f"{told}\nRead on"
    assert text(f"<main><article>{story}</article><p>Read on</p></main>") == told
    for names in ("share-price", "social science", "menu-of-the-day"):
        assert text(f"<article><p class='{names}'>Up two.</p>{story}</article>") == f"Up two.\n{told}"
    for names in ("share-buttons", "social", "related-posts", "comment depth-1", "ad acme"):
        assert text(f"<article>{story}<div class='{names}'>Up two.</div></article>") == told


def test_copies_of_a_page_keep_their_text(spark):
    """Copies, with and without an article, and cells that recur in the tables of different articles."""
    story = "<div>The bridge was closed.</div><div>Boats went on.</div><section>It opened again in May.</section>"
    pages = {"plain": f"<body>{story}</body>", "article": f"<body><article>{story}</article></body>"}
    rows = [(100 * k + i, f"http://{kind}.example/{i}", page, None) for k, (kind, page) in enumerate(pages.items()) for i in range(30)]
    rows += [(200 + i, f"http://table.example/{i}", f"<article><h1>Match {i}</h1><table><tr><td>Home<td>{i}</table></article>", None) for i in range(30)]
    found = texts(spark, rows)
    assert {found[i] for i in range(30)} | {found[100 + i] for i in range(30)} == {"The bridge was closed.\nBoats went on.\nIt opened again in May."}
    assert found[207] == "Match 7\nHome\n7"


def test_pages_nested_to_any_depth_are_read(spark):
    page = "<body><div>Start</div>" + "<font>" * 3000 + "<div>" * 3000 + "<p>Story %d told at length, far down.</p>"
    rows = [(i, f"http://deep.example/{i}", page % i, None) for i in range(6)]
    assert texts(spark, rows, min_pages=5) == {i: f"Story {i} told at length, far down." for i in range(6)}


def test_archives_give_back_every_page(spark, scratch):
    rng = random.Random(3)
    bodies = ["", "<p>same</p>", "é" * 70_000, "<p>a\r\n\r\nb</p>"]
    rows = [(i, rng.choice(["http://B.example/x", "https://www.a.example:443/y/?q=1", "http://a.example/y?q=2#top", None, "bad\r\nurl: [", "http://c.example/ü"]),
             rng.choice(bodies) if rng.random() < 0.6 else f"<p>{rng.random()}</p>" * rng.randrange(1, 90), None) for i in range(80)] + [(99, "http://x.example", None, None)]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = index_archives(spark, write_archives(pages, scratch, archive_bytes=4000), scratch, range_rows=20).collect()
    first = {}
    for i, _, html, _ in sorted(rows):
        first.setdefault(html or "", i)
    expected = {i: (len((html or "").encode()), base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode(),
                    "response" if first[html or ""] == i else "revisit", None if first[html or ""] == i else first[html or ""]) for i, _, html, _ in rows}
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == expected
    order = [(r.url_key, r.captured_at, r.page_id) for r in found]
    assert order == sorted(order) and len(found) == len(rows)
    system, root = open_folder(scratch)
    one = next(r for r in found if r.page_id == first["<p>same</p>"])
    with system.open_input_stream(f"{root}/{one.archive}", compression=None) as stream:
        at = {offset: record for offset, _, record in read_members(stream)}
    assert at[one.offset].endswith(b"\r\n\r\n<p>same</p>\r\n\r\n")


def test_no_pages_give_no_captures(spark, scratch):
    assert index_archives(spark, write_archives(spark.createDataFrame([], SCHEMA), scratch), scratch).count() == 0


def test_loser_tree_merges_any_runs():
    rng = random.Random(1)
    for k in range(9):
        runs = [sorted((rng.randrange(20),) for _ in range(rng.randrange(7))) for _ in range(k)]
        assert [runs[r][p] for r, p in LoserTree(runs)] == sorted(x for run in runs for x in run)


def test_url_keys():
    assert url_key("HTTP://www.News.Example.org:80/A/b/?q=1#x") == "org,example,news)/a/b?q=1"
    assert url_key("http://a.example:8080") == "example,a:8080)/"
