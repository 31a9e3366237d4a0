"""Page text and web archives on small made-up pages."""

import base64
import hashlib

from leadlake.llm import html_text, warc
from leadlake.sources.snapshot import run_folder

PAGES = "page_id bigint, url string, html string, text string"


def test_main_text_leaves_out_the_frame(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body class='has-sidebar'><header>Site</header><nav><ul><li>Menu</ul></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><header><h1>A &amp; B</h1></header><p>One<br>two <b>three<p>Four</p>"
            "<div class='ad'>Buy</div><form>Mail</form><section id=comments><p>First!</p></section></article><!-- x --><script>a='</p>'</script>"
            "<aside>More</aside><footer>&copy; us</footer>")
    rows = [(1, "http://a.example/1", page, "t"), (1, "http://a.example/1", page, "t"), (2, None, None, None), (3, "", "", ""), (4, "x", "a < b &lt; c", "")]
    found = html_text.extract_main_text(spark.createDataFrame(rows, PAGES)).select("page.page_id", "text").collect()
    assert sorted(map(tuple, found)) == [(1, "A & B\n\nOne two three\n\nFour")] * 2 + [(2, ""), (3, ""), (4, "a < b < c")]
    assert html_text.extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_style_tree_finds_a_frame_without_names(spark):
    rows = [(i, f"https://b.example/{i}", f"<div class=x1>Same on every page</div><div class=body><p>Text {i}</p><p>More {i * i}</p></div>", "") for i in range(20)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, PAGES)).select("page.page_id", "text").collect()
    assert {tuple(r) for r in found} == {(i, f"Text {i}\n\nMore {i * i}") for i in range(20)}


def test_a_large_shared_menu_does_not_take_the_article_with_it(spark):
    menu = "".join(f"<li>Section {n}</li>" for n in range(40))
    rows = [(i, f"https://e.example/{i}", f"<html><body><div class=top><ul>{menu}</ul></div><{tag}><h1>Title {i}</h1>"
             + "".join(f"<p>Text {n} of {i}</p>" for n in range(5)) + f"</{tag}></body></html>", "") for tag in ("article", "div") for i in range(20)]
    for part in (rows[:20], rows[20:]):
        found = html_text.extract_main_text(spark.createDataFrame(part, PAGES)).select("page.page_id", "text").collect()
        assert {tuple(r) for r in found} == {(i, "\n\n".join([f"Title {i}", *[f"Text {n} of {i}" for n in range(5)]])) for i in range(20)}


def test_names_do_not_remove_the_main_content():
    text = "A paragraph that is long enough to be the main thing on its page."
    side = "<div class=sidebar>Other news</div><nav><a href=/>A menu of links that together are longer than the whole text of the page, " + "and more " * 20 + "</a></nav>"
    wrapped = f"<div class=content-sidebar-wrap><article><header class=entry-header><h1>Title</h1></header><p>{text}</p></article>{side}</div>"
    widgets = "".join(f"<div class='elementor-widget elementor-widget-{kind}'><div class=elementor-widget-container><p>{t}</p></div></div>"
                      for kind, t in (("heading", "Title"), ("text", text), ("text", text)))
    assert html_text.main_text(f"<body>{wrapped}<footer>Us</footer></body>", {}) == f"Title\n\n{text}"
    assert html_text.main_text(f"<body>{widgets}{side}<footer>Us</footer></body>", {}) == f"Title\n\n{text}\n\n{text}"
    assert html_text.main_text(f"<body><article>Short</article><footer>{text}</footer></body>", {}) == "Short"
    titled = f"<body><div class=post><div class=entry-header><h1>Title</h1></div><p>{text}</p></div></body>"
    assert html_text.main_text(titled, {"/body/div.post/div.entry-header/h1": 1.0}) == f"Title\n\n{text}"


def test_copies_of_one_page_keep_their_text(spark):
    rows = [(i, "https://c.example/", "<nav>Menu</nav><article><p>The only text</p></article>", "") for i in range(12)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, PAGES)).select("text").distinct().collect()
    assert [r.text for r in found] == ["The only text"]


def test_archives_give_back_every_page(spark):
    pages = {1: "<p>é</p>", 2: "<p>é</p>", 3: None, 4: "", 5: "x\r\n\r\ny" * 40000, 7: "<p>é</p>"}
    rows = [(i, None if i == 5 else f"http://d.example/{i}\n", h, "") for i, h in pages.items()]
    folder = run_folder(spark, "warc-test")
    index = warc.write_archives(spark.createDataFrame(rows, PAGES), folder)
    found = {r.page_id: r for r in warc.read_archives(index, folder).collect()}
    assert len(found) == len(rows) == index.count()
    for i, html in pages.items():
        payload, refers_to = (html or "").encode(), {1: 7, 2: 7, 3: 4}.get(i)
        row = found[i]
        assert (row.refers_to, row.record_type) == (refers_to, "revisit" if refers_to else "response")
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert row.payload is None if refers_to else bytes(row.payload) == payload
    some = warc.read_archives(index.where("page_id = 5"), folder).collect()
    assert [bytes(r.payload) for r in some] == [pages[5].encode()]
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], PAGES), folder), folder).count() == 0
