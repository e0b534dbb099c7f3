"""Tests for main text extraction. All pages, hosts and comments are synthetic."""

import html
import re
from random import Random

from shelfmark.llm import queries
from shelfmark.llm.html_extraction import extract_main_text
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

BODY = "The tide came in slowly and the boats rose with it."
BOILERPLATE_HTML = (
    '<header><h1>Harbour News</h1></header><nav><a href="/">Home</a></nav><div id="cookie-bar">We use cookies.</div>'
    "<aside><p>Elsewhere today.</p></aside><form><p>Search us.</p><input></form><footer>All ours.</footer>"
    f'<section class="comments"><article><p>{"First! " * 40}</p></article></section>'
)
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just <b>text</b>": "just text",
    BOILERPLATE_HTML: "",
    f"{BOILERPLATE_HTML}<main><h1>Tides</h1><p>{BODY}</p></main>": f"Tides\n{BODY}",
    f"<article><header><h1>Tides</h1></header><div><p>{BODY}<p>{BODY}</div></article>": f"Tides\n{BODY}\n{BODY}",
    f'<div class="x"><h1>Tides</h1><div class="y"><p>{BODY}</p></div></div>': f"Tides\n{BODY}",
    f'<form><div class="has-sidebar"><h1>Tides</h1><p>{BODY}</p></div></form>': f"Tides\n{BODY}",
    f'<article><p>{BODY}</p><div class="ad">Buy.</div><ul><li><a>More</a></ul><p hidden>No</p></article>': BODY,
    "<p> a &amp;\n\t b&nbsp;&lt;c&gt; &#233;&#x41; &amp;lt; 1 < 2 </p>": "a & b <c> éA &lt; 1 < 2",
    '<P TITLE="a>b">un<I>brok</I>en<!-- <p>no</p> --> <a href=x/>link</a><BR>next': "unbroken link\nnext",
    '<title>No</title><script>x = "</p><p>no"</script><style>p{}</style><p>yes<script>cut off': "yes",
    "<article><ul><li>one<li>two</ul><table><tr><th>a<td>b</table>tail</article>": "one\ntwo\na\nb\ntail",
    '<p>seen <span style="display: none">unseen</span><button>Like</button>again</p></div></b>': "seen again",
    f'<article><p>{BODY}</p><div class="userComments">No.</div><div ID="SideBar">No.</div></article>': BODY,
    f'<div class="hasSidebar"><p>{BODY}</p><div class="kommentare">Nein.</div></div>': BODY,
    "<div>" * 20_000 + "deep": "deep",
    "<p>&#" + "9" * 5_000 + ";</p>": "�",
    "<article>" + f"<p>{BODY}</p>" * 20_000: "\n".join([BODY] * 20_000),
}


def make_pages_df(spark, rows):
    records = (
        {"page_id": page_id, "url": url, "html": page_html}
        for page_id, (url, page_html) in enumerate(rows)
    )
    return make_df(spark, records, "page_id bigint, url string, html string")


def collect_texts(extracted_df) -> list[str]:
    return [text for _, text in collect_sorted_rows(extracted_df, "page_id", "text")]


def test_pages_without_host_fall_back_to_best_container_per_page(spark):
    rows = [
        ([None, "", "no url"][n % 3], page_html)
        for n, page_html in enumerate(SINGLE_PAGE_CASES)
    ]
    assert collect_texts(extract_main_text(make_pages_df(spark, rows))) == list(
        SINGLE_PAGE_CASES.values()
    )


def test_host_voting_corrects_outlier_page_and_removes_repeated_boilerplate(
    spark, either_join
):
    rng = Random(2)
    articles = [generate_text(rng, 60) for _ in range(11)] + ["Short."]
    html_pages = [
        f'<div class="k{n}"><p>{article}</p><p class="z">Write to us.</p></div><div class="q">{generate_text(rng, 15)}</div>'
        for n, article in enumerate(articles)
    ]
    rows = [
        (f"https://user@Example.org:80/{n}", page_html)
        for n, page_html in enumerate(html_pages)
    ]
    rows.append(("https://other.example.org/", html_pages[-1]))
    extracted_df = extract_main_text(
        with_conflicting_columns(make_pages_df(spark, rows), "template", "text")
    )
    *same_host_texts, other_host_text = collect_texts(extracted_df)
    assert same_host_texts == articles and other_host_text != "Short."
    assert_conflicting_columns_preserved(extracted_df, "template")


def test_handles_host_with_two_templates_and_duplicate_pages(spark):
    html_pages = [f'<div class="a"><p class="lead">{BODY}</p></div>'] * 8 + [
        '<section class="b">Other.</section>'
    ] * 3
    extracted_df = extract_main_text(
        make_pages_df(spark, [("//h/", page_html) for page_html in html_pages])
    )
    assert collect_texts(extracted_df) == [BODY] * 8 + ["Other."] * 3


def test_host_voting_distinguishes_grid_columns_but_merges_numbered_article_parts(
    spark,
):
    rng = Random(5)
    articles = [generate_text(rng, 60) for _ in range(11)] + ["Short."]
    grid_template = '<div class="col col-4">{}</div><div class="col col-8">{}</div>'
    multipart_template = '<div class="text-1">{}</div><div class="ad">Buy.</div><div class="text-2">The end.</div>'
    rows = [
        ("//grid/", grid_template.format(generate_text(rng, 15), article))
        for article in articles
    ]
    rows += [("//parts/", multipart_template.format(article)) for article in articles]
    expected = articles + [f"{article}\nThe end." for article in articles]
    assert collect_texts(extract_main_text(make_pages_df(spark, rows))) == expected


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


def test_handles_malformed_html(spark):
    rng = Random(0)
    tags = "p div a b li ul td tr table article h1 h2 form nav svg span header".split()
    fragments = [*(f"<{tag}>" for tag in tags), *(f"</{tag}>" for tag in tags)]
    fragments += ["<i hidden>", "x", "y ", "<", "&", '="', "<br/>"]
    rows = [("//h/", "".join(rng.choices(fragments, k=60))) for _ in range(2_000)]
    texts = collect_texts(extract_main_text(make_pages_df(spark, rows)))
    assert len(texts) == len(rows) and all(
        line == line.strip() != "" for text in texts for line in text.splitlines()
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_expected_text(page_html: str) -> str:
        blocks = re.split(
            r"</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (page["page_id"], extract_expected_text(page["html"]))
        for page in read_sample_table(sample_dir, "pages").to_pylist()
    ]
    actual = collect_sorted_rows(
        queries.main_texts(spark, sample_dir), "page_id", "text", "n_chars"
    )
    assert actual == [(page_id, text, len(text)) for page_id, text in sorted(expected)]
