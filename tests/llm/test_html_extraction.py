"""Tests for HTML main text extraction. All pages in this file are synthetic."""

import re
from html import unescape

import pytest

from starlot.llm import html_extraction, html_tokens, queries
from starlot.llm.html_tokens import Outline
from starlot.llm.page_template import Template
from tests.llm.support import frame, prose, read_table_rows, with_conflicting_columns
from tests.support import assert_same_rows


def extract_article_text(html: str | None) -> str:
    """Return the expected text of a page that contains a single plain article element."""
    article = "".join(re.findall("<article>(.*)</article>", html or "", re.DOTALL))
    blocks = [
        " ".join(unescape(x).split()) for x in re.split("</?(?:h1|p|b|br)>", article)
    ]
    return "\n".join(filter(None, blocks))


def story(seed: int) -> list[str]:
    return [
        prose(seed, 5),
        *[prose(100 * seed + i + 1, 40) for i in range(1 + seed % 4)],
    ]


def make_unlabelled_page(seed: int, blocks: list[str] | None = None) -> str:
    """Build a page whose template can only be detected from repetition across pages."""
    title, *paragraphs = blocks or story(seed)
    promo = "<div class=q><p>Half price today.</p></div>" * (seed % 2)
    return f"""<div><h1>The Daily Example</h1><p>All the news.</p></div>
        <div><div><p>Seen {seed} times</p><h1>{title}</h1>{promo}<div id=t{seed}><p>
        {"<p>".join(paragraphs)}<p>Tell your friends.</div></div>
        <div><p>{prose(-seed - 5000, 30)}</p></div></div><div>Printed in Exampleton.</div>"""


def run_extraction(spark, sites: dict[str | None, list[str]]) -> list[str]:
    url_html_pairs = [(url, html) for url, htmls in sites.items() for html in htmls]
    rows = [
        {"page_id": i, "url": url, "html": html}
        for i, (url, html) in enumerate(url_html_pairs)
    ]
    pages = with_conflicting_columns(frame(spark, rows, "pages"))
    return [
        row.text for row in sorted(html_extraction.extract_main_text(pages).collect())
    ]


def extract_without_template(html: str) -> list[str]:
    outline, texts = html_tokens.tokenize(html)
    return [texts[index] for index in Template(None).main_texts(outline)]


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "sf0.1", "odd", "empty"])
@pytest.mark.parametrize("query", [queries.page_main_text])
def test_extracts_exactly_the_article_text(query, data, result):
    pages = read_table_rows(result.folder, "pages")
    pages = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in pages
    ]
    assert_same_rows(result.rows, [(*page, len(page[2])) for page in pages])


def test_infers_template_without_markup_hints(each_spark):
    articles = [
        *map(story, range(1, 9)),
        ["Short.", "Shorter than the column beside it."],
    ]
    # A passage quoted by many articles must not be treated as part of the template.
    articles = [
        [*blocks, "As was said."] if len(blocks) > 3 else blocks for blocks in articles
    ]
    pages = [make_unlabelled_page(seed, blocks) for seed, blocks in enumerate(articles)]
    sites = {"https://a.example/x": pages[:4], "HTTP://user@A.example?y": pages[4:]}
    assert run_extraction(each_spark, sites) == [
        "\n".join(blocks) for blocks in articles
    ]


def test_infers_template_for_each_equally_common_layout(each_spark):
    # The banner is more frequent than any single layout and appears in all of them.
    pages = [
        "<div class=strip>Open late.</div>" * (seed < 12)
        + f"<div class={name}>{make_unlabelled_page(seed)}</div>"
        for seed, name in enumerate("uvwxyz" * 11)
    ]
    expected = ["\n".join(story(seed)) for seed in range(66)]
    assert run_extraction(each_spark, {"//a.example": pages}) == expected


def test_infers_small_section_template_but_keeps_rare_duplicates_and_quotes(spark):
    pages = [make_unlabelled_page(seed) for seed in range(40)]
    articles = [story(seed) for seed in range(40)]
    pages[:6] = [f"<div class=sport>{page}</div>" for page in pages[:6]]
    for seed, article_seed, tag in [
        (6, 6, "table"),
        (7, 6, "table"),
        (8, 8, "pre"),
        (9, 9, "pre"),
    ]:
        title, first, *rest = story(article_seed)
        pages[seed] = make_unlabelled_page(
            seed, [title, f"{first}<{tag}>As was said.</{tag}>", *rest]
        )
        articles[seed] = [title, first, "As was said.", *rest]
    assert run_extraction(spark, {"//a.example": pages}) == [
        "\n".join(x) for x in articles
    ]


def test_preserves_text_of_duplicate_near_duplicate_and_hostless_pages(spark):
    def make_page(blocks):
        return f"<nav>Home</nav><div class=post><h1>{'</h1><p>'.join(blocks[:2])}<p>{blocks[2]}"

    versions = [[*story(1)[:2], f"Edited {n} times."] for n in range(6)]
    sites = {
        "//copies.example": [make_page(story(1))] * 6,
        "//versions.example": list(map(make_page, versions)),
        None: [make_page(story(1)), None],
    }
    expected = [*[story(1)] * 6, *versions, story(1), []]
    assert run_extraction(spark, sites) == ["\n".join(blocks) for blocks in expected]


def test_preserves_duplicate_rows_and_null_ids(spark):
    rows = [{"page_id": None, "url": "http://a.example", "html": "<p>Hi &#x1F600;"}] * 2
    actual = html_extraction.extract_main_text(frame(spark, rows, "pages")).collect()
    assert_same_rows(actual, [(None, "http://a.example", "Hi 😀", 4)] * 2)


@pytest.mark.parametrize(
    "roles, misfits",
    [
        ([1, 4, 9, 5, 4, 5, 2, 3], set()),
        ([1, 4, 2, 5, 3], {4}),
        ([1, 3, 2], {1}),
        ([1, 2, 3, 4], {4}),
    ],
)
def test_template_classes_must_be_ordered_and_nested(roles, misfits):
    template = Template(
        [{"roles": [1, 2, 3], "pages": 9}, {"roles": [4, 5], "pages": 9}]
    )
    assert template.misfits(Outline(roles)) == misfits


def test_excludes_boilerplate_identified_by_markup():
    html = """<title>Tab</title><form><div class="has-sidebar"><header><h1>Site</h1></header>
        <ARTICLE data-x='a>b'><header><h1>Head<i>line</i></h1></header><script>"</article>"</script>
        <p>1 < 2 &amp;&amp; <a href=x>a link</a>,\n\t&lt;b&gt;<!-- <p>no --> stays.<br>Next line.
        <div class="topAd">Buy.</div><ul><li>One<li>Two</ul><p hidden>No.</p></span></section>
        <ul><li><a>Older</a><li><a>Newer</a><li><a>Top</a></ul>
        <table><tr><td>A<td>B<tr><td>C</table>
        <form>Name <button>Send</button></form><div id=comments><article>First!</article></div>
        </article><aside>Tags</aside><div role=dialog>Agree?</div>
        <footer>End</footer></div></form>"""
    assert extract_without_template(
        html
    ) == "Headline|1 < 2 && a link, <b> stays.|Next line.|One|Two|A|B|C".split("|")


@pytest.mark.parametrize(
    "junk", ["<div>", "<a b='", "<", "<!--", "</p>", "<p class=ad>", "&a"]
)
def test_very_long_malformed_pages_take_linear_time(junk):
    assert extract_without_template("<article>Text.</article>" + junk * 50_000)
