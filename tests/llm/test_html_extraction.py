from __future__ import annotations

import html
import json
import re

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import generate_text, read_test_data, with_conflicting_columns
from tests.samples import frame
from thermotill.llm import queries
from thermotill.llm.html_extraction import (
    Template,
    infer_templates,
    extract_main_text,
    extract_page_text,
)
from thermotill.llm.markup import parse


def run_extraction(spark, pages):
    pages_df = frame(spark, "page_id bigint, url string, html string", pages)
    return extract_main_text(with_conflicting_columns(pages_df)).drop("url")


def make_non_semantic_page(n: int, paragraphs: list[str]) -> str:
    """Build a page with no semantic markup, so boilerplate must be inferred from same-host pages."""
    links = "".join(
        f"<li><a href='/{k}'>{generate_text(n + k, 1)}</a>" for k in range(2 + n % 3)
    )
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    return f"""<div class=x1><ul>{links}</ul></div>
        <div class=y><p>{generate_text(0, 400)}</p></div>
        <div class=z><h1>Title {n}</h1>{body}<p>Sign up for more like this.</p></div>
        <div class=w>{generate_text(50 + n, 12)}</div>"""


def test_removes_host_boilerplate_without_semantic_markup(spark):
    articles = [
        [generate_text(10 * n + k, 40) for k in range(1 + n % 4)] for n in range(12)
    ]
    articles[3] = ["Short."]
    for article in articles[4:10]:
        article.append("A passage that half of the articles quote.")
    urls = ["https://Example.org/a", "http://me@example.org:80/b?c", "example.org/d"]
    pages = [
        (n, urls[n % 3], make_non_semantic_page(n, texts))
        for n, texts in enumerate(articles)
    ]
    expected = [
        (n, "\n\n".join([f"Title {n}", *texts])) for n, texts in enumerate(articles)
    ]
    assert_rows_equal(
        run_extraction(spark, [*pages, pages[0]]), [*expected, expected[0]]
    )


def test_infers_template_for_layout_on_five_percent_of_host_pages(spark):
    articles = [
        [generate_text(1000 + 10 * n + k, 40) for k in range(1 + n % 4)]
        for n in range(240)
    ]
    htmls = [make_non_semantic_page(n, texts) for n, texts in enumerate(articles[:12])]
    htmls[0] += "<div class=nowhere-else></div>"
    htmls += [
        f"<section><h1>Title {n}</h1><p>{'<p>'.join(articles[n])}"
        for n in range(12, 240)
    ]
    pages = [(n, f"https://example.org/{n}", page) for n, page in enumerate(htmls)]
    expected = [
        (n, "\n\n".join([f"Title {n}", *texts])) for n, texts in enumerate(articles)
    ]
    assert_rows_equal(run_extraction(spark, pages), expected)


def test_template_size_does_not_grow_with_layout_count(spark):
    htmls = [
        f"<div class={'k' * (1 + n // 4)}><p>Always<p>Story {n}" for n in range(200)
    ]
    rows = [(n, "example.org", "example.org", page) for n, page in enumerate(htmls)]
    pages = frame(spark, "page_id bigint, url string, host string, html string", rows)
    templates = [json.loads(row.classes) for row in infer_templates(pages, 4).collect()]
    assert len(templates) == 50
    assert all(
        0 < sum(map(len, template)) < len(parse(htmls[0]).tokens)
        for template in templates
    )


def test_duplicated_article_with_unique_element_is_not_boilerplate(spark):
    articles = [[generate_text(1000 + n, 200)] for n in range(60)]
    htmls = [make_non_semantic_page(n, texts) for n, texts in enumerate(articles)]
    texts = [f"Title {n}\n\n{text}" for n, (text,) in enumerate(articles)]
    duplicate_page = make_non_semantic_page(
        60, ["A short story.<blockquote>A quote.</blockquote>"]
    )
    htmls += [f"{duplicate_page}<div class=v>{n}</div>" for n in range(4)]
    texts += ["Title 60\n\nA short story.\n\nA quote."] * 4
    htmls += [
        make_non_semantic_page(61, ["Untitled.<pre>Code.</pre>"]).replace(
            "Title 61", ""
        )
    ] * 4
    texts += ["Untitled.\n\nCode."] * 4
    pages = [(n, f"https://example.org/{n}", page) for n, page in enumerate(htmls)]
    assert_rows_equal(run_extraction(spark, pages), list(enumerate(texts)))


def test_handles_duplicates_small_hosts_and_missing_values(spark):
    page = "<nav>Menu</nav><article><h1>Same</h1><p>Story</p><p>{}</p></article>"
    pages = [(n, "https://copies.example/", page.format("again")) for n in range(6)]
    pages += [(6, "https://small.example/", page.format(6)), (7, None, page.format(7))]
    pages += [
        (None, "", page.format(8)),
        (9, "https://copies.example/", None),
        (10, "::", ""),
    ]
    texts = [f"Same\n\nStory\n\n{suffix}" for suffix in [*["again"] * 6, 6, 7, 8]] + [
        "",
        "",
    ]
    assert_rows_equal(
        run_extraction(spark, pages),
        [(page[0], text) for page, text in zip(pages, texts)],
    )
    assert run_extraction(spark, []).isEmpty()


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "plain  &lt;text&gt; &amp;amp; &#233;&#x1F366; 1 < 2",
            "plain <text> &amp; é🍦 1 < 2",
        ),
        ("<P>un<B>bro</B>ken<br>line<p>\n next\t one ", "unbroken line\n\nnext one"),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>c -->x",
            "x",
        ),
        ('<p title="a > b">x<svg><text>y</text></svg><button>Buy</button>z', "xz"),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table></div></p>",
            "a\n\nb\n\nc\n\nd",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header>x",
            "T\n\nx",
        ),
        ("<main><p>x<div class=ad-slot>a</div><p hidden>h<form>f</form><p>y", "x\n\ny"),
        ("<article><p>x</p><section id=comments><article>long comment</article>", "x"),
        (
            "<form><div class='post has-sidebar'><h1>T</h1><p>x</div><aside>a</aside>",
            "T\n\nx",
        ),
        (
            "<div><a href=/>Home</a></div><h1>T</h1><div><p>the story</div>",
            "T\n\nthe story",
        ),
        (
            "<div><h1>T</h1><div>short</div><div>a longer one</div>",
            "T\n\nshort\n\na longer one",
        ),
        (
            "<div><h1>T</h1><div id=a><p>story</div><div id=b><div><p>long reply",
            "T\n\nstory",
        ),
        (
            "<div><p>today<div id=a><h1>T</h1><p>the story</div><div>box</div>",
            "T\n\nthe story",
        ),
        ("<table><tr><td><a href=/>Home</a><td>one<br> <br>two</table>", "one\n\ntwo"),
        ("<article>first</article><article>other</article>", "first"),
        ("<nav>only</nav><footer>furniture</footer>", ""),
        ("x<p class='cut off", "x"),
    ],
)
def test_extracts_text_without_template(markup, text):
    assert extract_page_text(parse(markup), Template([], {})) == text


@pytest.mark.parametrize("holder", ["main", "div"])
@pytest.mark.parametrize("n_leads", [3, 4, 40])
def test_keeps_title_lead_and_conclusion_in_separate_containers(holder, n_leads):
    lead = [f"Lead {n}." for n in range(n_leads)]
    body = [generate_text(n, 200) for n in range(3)]
    page = f"""<div><p>Before</div><{holder}><h1>T</h1><div class=a><p>{"<p>".join(lead)}</div>
        <div class=b><p>{"<p>".join(body)}</div>
        <div class=c><p>The end.<ul><li>A point<li><a href=/>Home</a></ul></div>
        </{holder}><div><p>After</div>"""
    expected = ["T", *lead, *body, "The end.", "A point"]
    assert extract_page_text(parse(page), Template([], {})) == "\n\n".join(expected)


def test_extracts_all_text_from_large_deeply_nested_malformed_page():
    blocks = [f"block {n}" for n in range(20_000)]
    markup = (
        "<div>" * 20_000
        + "".join(f"<p>{block}</span>" for block in blocks)
        + "<a " * 20_000
    )
    assert extract_page_text(parse(markup), Template([], {})) == "\n\n".join(blocks)


def test_ignores_out_of_order_and_interleaved_token_classes():
    page = parse("<div>a</div><p>b</p><pre>c</pre>")
    div, _, div_end, p, _, p_end, pre, _, pre_end = page.tokens
    nested = [[div, div_end, pre, pre_end], [p, p_end]]
    assert Template(nested, {}).tokens_on(page) == {*nested[0], *nested[1]}
    interleaved = [[div, p], [div_end, p_end], [pre_end, pre]]
    assert Template(interleaved, {}).tokens_on(page) == {div, p}


def test_page_texts_query_returns_article_text(spark, medium):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    pages = read_test_data(medium, "pages", "page_id", "url", "html")
    expected = [
        (n, url, extract_article(page), len(extract_article(page)))
        for n, url, page in pages
    ]
    assert_rows_equal(queries.page_texts(spark, medium), expected)
