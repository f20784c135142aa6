"""Tests for main-text extraction from single pages and by per-host consensus."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_df, prose, with_extra_columns
from tests.support import assert_same_rows, collect_tuples
from trialhouse.llm import frames
from trialhouse.llm.extraction import find_consensus_paths, extract_main_text
from trialhouse.llm.markup import Page

PAGE_SCHEMA = "page_id long, url string, html string"
FILLER = " ".join(prose(0, 60))
FRAGMENTS = [*"<>/='\" x&", *"<p> </p> <div> </div> <td <li> <a> <!--".split()]


def extract_single_page_text(html: str) -> str:
    container = Page(html).best_container()
    return container.text() if container else ""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain  words\n", "plain words"),
        ("<p>a &amp;lt; b&#233;&#x21; 1 < 2", "a &lt; bé! 1 < 2"),
        ("<p>first<p>in<b>line</b><br>next</p>end", "first inline next end"),
        (
            '<title>no</title><script>x="</p>"</script><STYLE>p{}</style><!-- <p>no -->yes',
            "yes",
        ),
        (
            '<div title="a > b"><p>kept</div></span></div><div hidden>long and hidden',
            "kept",
        ),
        (
            "<nav><div>menu</div></nav><footer><p>legal</p></footer><aside>more</aside>",
            "",
        ),
        (
            "<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>",
            "one two a b c",
        ),
        (
            "<header>site</header><article><header><h1>Title</h1></header><div class=body>"
            f"<p>{FILLER}</p><div class='ad-slot'>buy</div><form><p>sign up</form>"
            "<ul><li><a href=/1>next</a><li><a href=/2>previous</a></ul></div>"
            "<p>See <a href=/3>this</a>.<footer>tags</footer></article>"
            f"<section id=comments><article><p>{FILLER * 9}</article></section>",
            f"Title {FILLER} See this.",
        ),
        (
            "<form><div class='page has-sidebar'><div class=cookieNotice>we use cookies</div><div>"
            f"<h1>Title</h1><div class=part>{FILLER}</div><div class=part>rest</div></div>"
            "<div>unnamed side text</div></div></form>",
            f"Title {FILLER} rest",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>cut off <a href='" + "<a " * 20_000, "cut off"),
    ],
    ids=lambda value: value[:24],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_single_page_text(html) == text


@pytest.mark.parametrize(
    "furniture",
    [
        "<ol class=commentlist><li>reader</ol>",
        "<div class=discussion><p>reader</div>",
        "<section class=responses><h2>One response</h2><article><p>reader</article></section>",
        "<div class='post comment'>reader</div>",
        "<div class=content id=comments>reader</div>",
        "<div class=content role=complementary>side</div>",
        "<div class=side-bar>side</div>",
        "<div class=mainmenu>home</div>",
        "<div role=search>find</div>",
        "<div class=adbox>buy</div>",
        "<b><div class=ad>buy</b> now</div>",
        "<span class=ad><p>buy</span>",
        "<button><div>press</button>",
    ],
)
def test_removes_boilerplate_inside_article(furniture):
    assert (
        extract_single_page_text(
            f"<article><h1>Title</h1>{furniture}<p>{FILLER}</article>"
        )
        == f"Title {FILLER}"
    )


@pytest.mark.parametrize(
    ("content", "text"),
    [
        ("<h2 id=social-life>Social life</h2>", "Social life"),
        ("<section id=discussion><p>We found</section>", "We found"),
        (
            "<pre><code>x = 1 <span class=code-comment># why</span></code></pre>",
            "x = 1 # why",
        ),
        ("<p class=download>a thread ahead", "a thread ahead"),
    ],
)
def test_keeps_content_with_boilerplate_like_id_or_class(content, text):
    assert (
        extract_single_page_text(f"<article><p>{FILLER}</p>{content}</article>")
        == f"{FILLER} {text}"
    )


@pytest.mark.parametrize(
    ("header", "text"),
    [
        ("<header><h1>Title</h1></header>", f"Title {FILLER}"),
        ("<header>You are here</header>", FILLER),
        ("<header class=site-header><h1>Site</h1></header>", FILLER),
    ],
    ids=["title", "no title", "site name"],
)
def test_keeps_header_in_main_only_if_it_contains_title(header, text):
    assert extract_single_page_text(f"<main>{header}<p>{FILLER}</main>") == text


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_parses_arbitrary_markup_and_resolves_best_container_path(fragments):
    page = Page("".join(fragments))
    if best := page.best_container():
        assert best.text() and page.container_at(best.path_id).score >= best.score


def make_templated_page(page_id: int, article: str) -> str:
    """Build a page with non-semantic class names and a sidebar that outscores a short article."""
    return (
        f'<body class="p{page_id}"><div class="k"><div class="a-{page_id}"><p>{article}</p></div>'
        f'<div class="b"><p>{FILLER}</p></div></div></body>'
    )


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_host_consensus_corrects_single_page_extraction(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    articles = [
        " ".join(prose(size, size)) for size in (0, 3, *range(100, 110), 50_000)
    ]
    cases = [
        *(
            (f"https://News.example:80/{n}", make_templated_page(n, text), text)
            for n, text in enumerate(articles)
        ),
        ("http://news.example/about", "<main>another layout</main>", "another layout"),
        ("http://other.example/", make_templated_page(0, "short"), FILLER),
        *[(None, "<p>no address", "no address")] * 2,
        ("not an address", None, ""),
        ("http://news.example/", "", ""),
    ]
    pages = create_df(spark, [(None, url, html) for url, html, _ in cases], PAGE_SCHEMA)
    extracted_df = extract_main_text(
        with_extra_columns(pages, "text", "host", "paths", "page")
    )
    expected = [(url, text, "extra") for url, _, text in cases]
    assert_same_rows(collect_tuples(extracted_df, "url", "text", "host"), expected)


def test_extracts_full_multipart_article_when_host_pages_are_single_part(spark):
    first_part, middle_part, last_part = (
        f"<div class=part><p>{text}</div>" for text in ("first", FILLER, "last")
    )
    sidebar = "<div class=b>side</div>"
    advert = "<div class='part ad'>buy</div>"
    cases = [
        *(
            (f"<div class=part><p>{FILLER} {n}</div>", f"{FILLER} {n}")
            for n in range(60)
        ),
        (f"{first_part}{middle_part}{last_part}", f"first {FILLER} last"),
        (f"<h1>Title</h1>{first_part}{advert}{middle_part}", f"Title first {FILLER}"),
        (
            f"{first_part}<h2>Next</h2>{middle_part}{sidebar}{advert}{last_part}{sidebar}",
            f"first Next {FILLER} last",
        ),
        (
            f"<div class=part-1>first</div><div class=part-2>{FILLER}</div>",
            f"first {FILLER}",
        ),
    ]
    rows = [
        (n, "//host/", f"<div class=k>{html}</div>")
        for n, (html, _) in enumerate(cases)
    ]
    actual = collect_tuples(
        extract_main_text(create_df(spark, rows, PAGE_SCHEMA)), "page_id", "text"
    )
    assert_same_rows(actual, [(n, text) for n, (_, text) in enumerate(cases)])


def test_excludes_sidebar_without_class_from_article():
    page = Page(f"<div class=k><div>{FILLER}</div><div>side</div></div>")
    assert page.article_at(page.best_container().path_id).text() == FILLER


def test_ranks_paths_by_support_and_counts_duplicate_text_once(spark):
    def make_pages(template: str, count: int) -> list[tuple]:
        return [
            (0, "//host/", template.format(f"{FILLER} {number}"))
            for number in range(count)
        ]

    rows = [
        *make_pages("<div>{}", 6),
        *make_pages("<div>site<div class='b x'>{}</div><div>side</div>", 3),
        *make_pages("<div class=a>{}", 3),
        *make_pages("<div class=rare>{}", 1),
        *make_pages("<div class=fixed>always the same", 9),
    ]
    consensus_df = find_consensus_paths(create_df(spark, rows, PAGE_SCHEMA))
    assert collect_tuples(consensus_df, "host", "paths") == [
        ("host", ["div.a", "div>div.b", "div"])
    ]
