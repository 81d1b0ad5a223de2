import re
from html import unescape

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmood.llm.jobs import extract_page_texts
from reelmood.llm.page_outline import PageOutline
from tests.llm.corpus import collect_sorted_by_id, random_text, read_column, write_table

BOILERPLATE_HTML = """
    <header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div class="cookieNotice">We use cookies</div>
    <aside><article>A teaser that is much longer than the article itself</article></aside>
    <div id="comments"><article><p>A made-up comment that is longer than the article too</p></article></div>
    <form><div>Sign up for more</div><input></form><script>document.write("</p><p>no")</script><style>p{}</style>
    <div hidden>unseen</div><p style="display: none">unseen</p><!-- <p>no</p> --><footer>Imprint</footer>
"""
FRAGMENTS = "<p> </p> <div> </div> <nav> <main> <a> </a> <li> <td> <form> <h1> < > ' & x <!-- -->".split()


def extract_text_from_html(html: str) -> str:
    outline = PageOutline(html, {})
    return outline.text_at(outline.best_path()) or ""


def write_pages(data_dir, pages):
    urls, html_sources = (
        pa.array([page[column] for page in pages], pa.string()) for column in (0, 1)
    )
    return write_table(
        data_dir,
        "pages",
        page_id=pa.array(range(len(pages)), pa.int64()),
        url=urls,
        html=html_sources,
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            f"{BOILERPLATE_HTML}<article><h1>Title</h1><p>One</p></article>{BOILERPLATE_HTML}",
            "Title\nOne",
        ),
        (
            f"<body class='has-sidebar'><div class='with-sidebar'><div><p>One<p>Two</div></div>{BOILERPLATE_HTML}",
            "One\nTwo",
        ),
        (BOILERPLATE_HTML, ""),
        (
            "<article><p> a \n\t<b>b</b>c &amp;lt; &#233;&nbsp;&copy; 1 < 2 &am</p>",
            "a bc &lt; é © 1 < 2 &am",
        ),
        (
            "<ARTICLE><P><b>one<br><p>two<ul><li>three<li>four</ul></i></div>five",
            "one\ntwo\nthree\nfour\nfive",
        ),
        (
            "<article><header><h1>Title</h1>by me</header>a<div class='ad'>Buy</div>b</article>",
            "Title\na\nb",
        ),
        (
            "<article><p>See <a href='a>b'>this</a></p><p><a href=x>Only a link</a></p>",
            "See this\nOnly a link",
        ),
        (
            "<article><p>Text</p><div><a>One</a> <a>Two</a> <a>Three</a></div></article>",
            "Text",
        ),
        ("<main><article><p>Text</p><form>Your name</form></article></main>", "Text"),
        ("<form><div>Search</div><div class=content><p>Text</p></div></form>", "Text"),
        (
            "<div><h1>Title</h1><div><p>A paragraph</p><p>Another</p></div></div>",
            "Title\nA paragraph\nAnother",
        ),
        (
            "<table><tr><td><a>a</a><a>b</a><a>c</a><td>The story<p>goes on<tr><td>Legal</table>",
            "The story\ngoes on",
        ),
        (
            "<article><pre>x = 1 <span class=comment># one</span></pre></article>",
            "x = 1 # one",
        ),
        (
            "<div class=post><div class=post-header><h1>Title</h1>by me</div><div><p>Text</div></div>",
            "Title\nText",
        ),
        ("<div class=header>The name of the site</div><div>Text</div>", "Text"),
        (
            "<div class=content-sidebar-wrap><main>Text</main><div>More links</div></div>",
            "Text",
        ),
        ("just text", "just text"),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert extract_text_from_html(html) == text


@pytest.mark.parametrize(
    "part",
    [
        "<div>x",
        "<b>",
        "<a ",
        "<!--",
        "<p a='",
        "</i>",
        "<script ",
        "<li><ul>",
        "<form>x",
    ],
)
def test_parses_malformed_html_in_linear_time(part):
    assert (
        PageOutline("<article>kept</article>" + part * 50_000, {}).text_at(
            "body/article"
        )
        == "kept"
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_blocks_are_non_empty_and_whitespace_normalized(fragments):
    assert all(
        block and block == " ".join(block.split())
        for block in extract_text_from_html("".join(fragments)).splitlines()
    )


def test_host_level_path_overrides_page_level_path(spark, tmp_path, no_broadcasts):
    def build_page(item_id, article, boilerplate):
        return f"<div class='a item-{item_id}'>{article}</div><div class='b'>{boilerplate}</div>"

    outlier_html = build_page(9, "short", random_text(9, 50))
    pages = [
        *(
            (
                f"https://One.example/{seed}",
                build_page(seed, random_text(seed, 50), "few words"),
            )
            for seed in range(3)
        ),
        ("http://user@one.example:80/misled", outlier_html),
        ("https://two.example/", outlier_html),
        (None, outlier_html),
        ("https://one.example/other-template", "<main>Elsewhere</main>"),
        ("https://one.example/null", None),
        ("", ""),
        ("https://one.example/long", build_page(8, "<p>word</p>" * 100_000, "")),
    ]
    rows = collect_sorted_by_id(extract_page_texts(spark, write_pages(tmp_path, pages)))
    expected = [
        *(random_text(seed, 50) for seed in range(3)),
        "short",
        random_text(9, 50),
        random_text(9, 50),
        "Elsewhere",
        "",
        "",
    ]
    assert [row.text for row in rows] == [*expected, "\n".join(["word"] * 100_000)]
    assert [(row.url, row.n_chars) for row in rows] == [
        (page[0], len(row.text)) for page, row in zip(pages, rows)
    ]
    assert rows[3].path == "body/div.a.item-#"


def test_extracts_article_element_from_stored_pages(spark, data_dir):
    def extract_article_text(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", inner_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    expected = [
        extract_article_text(html) for html in read_column(data_dir, "pages", "html")
    ]
    assert [
        row.text for row in collect_sorted_by_id(extract_page_texts(spark, data_dir))
    ] == expected


@pytest.mark.parametrize("count", [0, 3])
def test_handles_empty_table_and_duplicate_pages(spark, tmp_path, count):
    data_dir = write_pages(
        tmp_path, [("//a.example", "<main>tie</main><div class=post>TIE</div>")] * count
    )
    assert [row.text for row in extract_page_texts(spark, data_dir).collect()] == [
        "tie"
    ] * count
