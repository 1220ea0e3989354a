from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemill.llm.html_blocks import extract_text_blocks
from casemill.llm.main_text import TemplateConfig, extract_main_text
from casemill.llm.suffix_array import find_shared_substrings, build_suffix_array
from tests.llm.corpus import generate_words, runs
from tests.support import assert_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
TOKEN_SEQUENCES = st.lists(
    st.lists(st.integers(0, 2), min_size=1, max_size=20), min_size=1, max_size=5
)


def generate_sentence(seed, length=30):
    return " ".join(generate_words(seed, length))


@settings(deadline=None)
@given(TOKEN_SEQUENCES, st.integers(1, 7))
def test_suffix_array_sorts_suffixes_and_counts_distinct_pages(pages, length):
    tokens = [token for page in pages for token in page]
    prefixes = [
        tokens[start : start + length]
        for start in build_suffix_array(np.array(tokens), length)[0]
    ]
    assert prefixes == sorted(
        tokens[start : start + length] for start in range(len(tokens))
    )

    page_counts = Counter(
        ngram
        for page in pages
        if len(page) >= length
        for ngram in set(runs(page, length))
    )
    starts = find_shared_substrings(
        np.array(tokens), np.array(list(map(len, pages))), length, 2
    )
    assert [tuple(tokens[start : start + length]) for start in starts] == sorted(
        ngram for ngram in page_counts if page_counts[ngram] >= 2
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;amp; b&#233;&nbsp; &lt;p&gt;\n c", ["a &amp; bé <p> c"]),
        ("<p><b>un<i>closed<br>line<p>1 < 2", ["unclosed line", "1 < 2"]),
        (
            '<title>t</title><SCRIPT>x="</p>"</SCRIPT ><style>p{}</style>a<!-- <p>no --> b<!-- open',
            ["a b"],
        ),
        ("<p title='a>b' data-x=\"<nav>\">kept</p></div></p>after", ["kept", "after"]),
        (
            "<nav><ul><li>menu</nav><aside>s</aside><form><p>f</form><footer>f</footer><p hidden>h<p>body",
            ["body"],
        ),
        (
            '<div class="cookie-notice"><div>c</div>c</div><div id=comments><article>c</article></div>x',
            ["x"],
        ),
        (
            '<div class="has-sidebar load">a<span class="ad">b<span>c</span>d</span></div>',
            ["a"],
        ),
        (
            "<header><h1>site</h1></header><article><header><h1>head</h1>by me</header>text",
            ["head", "text"],
        ),
        (
            "<div class=post><div class=post-header><h1>head</h1>by me</div>text</div>",
            ["head", "text"],
        ),
        (
            "<ul><li class=ad>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>",
            ["b", "c", "d", "e"],
        ),
        (
            "<p><a href=/>Home</a> | <a href=/b>About</a><p>see <a href=/c>this</a> page",
            ["see this page"],
        ),
        (
            "<form><article><a href=/>only a link</a><svg><title/><text>t</text></svg></article></form>",
            ["only a link"],
        ),
    ],
)
def test_extracts_text_blocks_from_html(html, blocks):
    assert [text for _, text in extract_text_blocks(html)] == blocks


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", "<b>", "</i>", "<!--", "<p a='", "<script ", "<div>", "&", "<a b=c"],
)
def test_parses_pathological_html_in_linear_time(piece):
    assert len(extract_text_blocks(piece * 100_000)) <= 1


@pytest.mark.parametrize("part_pages", [512, 8])
def test_removes_unmarked_boilerplate_only_within_its_host(
    table, many_partitions, part_pages
):
    banner = generate_sentence("banner", 12)
    legal = generate_sentence("legal", 25)
    quote = generate_sentence("quote")
    promo = generate_sentence("plug")
    rows, expected = [], []
    for page_id in range(100):
        body = [
            generate_sentence(page_id),
            *[quote] * (page_id < 39),
            f"{generate_sentence(-page_id - 1)} {banner}",
        ]
        blocks = [
            banner,
            "Log in",
            "Help me",
            f"{legal} {page_id}",
            *body,
            legal,
            *[promo] * (page_id < 40),
        ]
        rows.append(
            (
                page_id,
                f"http://BIG.example/{page_id}",
                "".join(f"<div>{block}</div>" for block in blocks),
            )
        )
        expected.append((page_id, "\n".join(body), len(blocks) - len(body)))
    rows.append((100, "http://other.example/", f"<div>{legal}</div>"))
    extracted_df = extract_main_text(
        table(PAGES_SCHEMA, rows), TemplateConfig(part_pages=part_pages)
    )
    assert_rows(extracted_df.drop("url"), [*expected, (100, legal, 0)])


def test_removes_shared_article_line_but_preserves_duplicate_articles(table):
    boilerplate = generate_sentence("plea", 10)
    story = generate_sentence("story", 200)
    articles_by_host = {
        "varied": [
            ([generate_sentence(n), boilerplate], [generate_sentence(n)])
            for n in range(12)
        ],
        "few": [([generate_sentence(n), boilerplate],) * 2 for n in range(9)],
        "mirror": [([f"Edition {n}", story],) * 2 for n in range(12)],
        "same": [([story],) * 2] * 30,
    }
    pages = [
        (host, *page)
        for host, articles in articles_by_host.items()
        for page in articles
    ]
    rows = [
        (n, f"http://{host}.test", "x<article>" + "<p>".join(input_blocks))
        for n, (host, input_blocks, _) in enumerate(pages)
    ]
    extracted_df = extract_main_text(table(PAGES_SCHEMA, rows)).select(
        "page_id", "text"
    )
    assert_rows(
        extracted_df,
        [
            (n, "\n".join(expected_blocks))
            for n, (_, _, expected_blocks) in enumerate(pages)
        ],
    )


def test_returns_one_row_per_input_row_for_edge_cases(table):
    long_text = generate_sentence(1, 500_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "x", "<p>a"),
        (None, "x", "<p>a"),
        (3, "http://a.example", long_text),
    ]
    pages_df = table(
        f"{PAGES_SCHEMA}, text int, host int", [(*row, 1, 2) for row in rows]
    )
    expected = [
        (*row[:2], text, 0) for row, text in zip(rows, ["", "", "a", "a", long_text])
    ]
    assert_rows(extract_main_text(pages_df), expected)
    assert extract_main_text(pages_df.limit(0)).count() == 0
