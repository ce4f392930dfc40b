import html
import re
import time

import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.main_text import extract_main_text, main_text
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    create_df,
    get_physical_plan,
    generate_text,
    read_rows,
    with_extra_columns,
)

PAGE_SCHEMA = pa.schema({"page_id": pa.int64(), "html": pa.string()})
A, B, C = (
    f"{generate_text(20, seed)}, {generate_text(15, seed + 10)}." for seed in range(3)
)
ARTICLE_HTML = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(6, n)}</a></li>' for n in range(12))
    + "</ul>"
)
# Synthetic reader comments that are longer than the article.
COMMENTS_HTML = "".join(
    f"<div><p>{generate_text(60, n)}, yes, no.</p></div>" for n in range(8)
)

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article></main><footer>c</footer>",
    "unnamed boxes": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>Small print.</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>Buy now</table>",
    "long comments": f'<div class="post">{ARTICLE_HTML}</div><div id="readerComments">{COMMENTS_HTML}</div>',
    "advert between": f'<div><div><p>{A}<p>{B}</div></div><div class="ad-slot">{A}</div><div><div><p>{C}</div></div>',
    "sections": f"<article><section><div><p>{A}<p>{B}</div></section><section><p>{C}</section></article><p>Beside.</p>",
    "furniture inside": f"<div><p>{A}</p><aside>{B}</aside><p>{B}</p><form><p>Join</form>{LINKS_HTML}<p>{C}</p></div>",
    "page in a form": f"<form><article>{ARTICLE_HTML}</article></form>",
    "misleading wrapper": f'<div class="has-sidebar"><div class="sidebar-layout"><main>{ARTICLE_HTML}</main></div></div>',
    "line breaks": f"<div>{A}<br><br>{B}<br/>{C}</div>",
    "hidden": f'<div><p>{A}<span hidden>x</span></p><p style="display: none">{A}</p><p>{B}</p><p>{C}</p></div>',
    "list": f"<div><p>{A}</p><ul><li>{B}<li>{C}</ul></div>",
    "broken": f"</span></div><div><p><b>{A}<p>{B}</b></i><![odd]><p>{C}<!-- <p>no</p> --><script>'</p>'",
    "deep": "<div>" * 5000 + ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<html><head><title>T</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
    assert main_text(page) == f"{A}\n{B}\n{C}"


@pytest.mark.parametrize("depth", [15, 5000])
@pytest.mark.parametrize("layout", ["page in a form", "misleading wrapper"])
def test_extracts_wrapped_article_at_any_depth(layout, depth):
    boilerplate = f"<form>{COMMENTS_HTML}</form><aside>{COMMENTS_HTML}</aside>"
    assert (
        main_text("<div>" * depth + boilerplate + LAYOUTS[layout]) == f"{A}\n{B}\n{C}"
    )


def test_parses_many_headlines_in_nested_boilerplate_in_linear_time():
    start_time = time.process_time()
    assert (
        main_text(
            f"<article>{ARTICLE_HTML}</article>" + "<aside><form><h1>x</h1>" * 20_000
        )
        == f"{A}\n{B}\n{C}"
    )
    assert time.process_time() - start_time < 3


def test_normalizes_entities_whitespace_and_inline_markup():
    page = '<article><h1> A &amp;\n B </h1><p>x<i>y</i>&#233;&nbsp; <a href="/">z</a> &lt;p&gt;</p><p> </p></article>'
    assert main_text(page) == "A & B\nxyé z <p>"


def test_prefers_one_word_article_over_long_ad():
    assert main_text(f'<div class="ad">{A}</div><article><p>Yes</p></article>') == "Yes"
    assert main_text(f'<div class="ad">{A}</div><article></article>{LINKS_HTML}') == ""


def test_handles_edge_case_pages(spark):
    long_text = generate_text(100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "<"),
        (None, "bare text"),
        (4, ARTICLE_HTML),
        (4, ARTICLE_HTML),
        (5, f"<p>{long_text}"),
    ]
    expected_texts = [
        "",
        "",
        "<",
        "bare text",
        f"{A}\n{B}\n{C}",
        f"{A}\n{B}\n{C}",
        long_text,
    ]
    extracted_df = extract_main_text(
        with_extra_columns(create_df(spark, rows, PAGE_SCHEMA), "TEXT", "n_chars")
    )
    expected = [
        (page_id, text, len(text), "odd.name")
        for (page_id, _), text in zip(rows, expected_texts)
    ]
    assert_rows_equal(extracted_df.drop("html"), expected)
    assert extract_main_text(create_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_page_texts_query_extracts_article_element(spark, corpus_dir):
    expected = []
    for page_id, url, page in read_rows(corpus_dir, "pages", "page_id", "url", "html"):
        fragments = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    result_df = queries.page_texts(spark, corpus_dir)
    assert_rows_equal(result_df, expected)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )


def test_keeps_article_inside_wrapper_with_boilerplate_class_name():
    article_text = "The ferry left at dawn, as it always had, and came back at noon."
    teaser = "<div class='sidebar'><article><h2>Also</h2><p>Cheap, cheerful, and close to home.</p></article></div>"
    page = f"<div class='content-sidebar-wrap'><article><h1>Ferry</h1><p>{article_text}</p></article>{teaser}</div>"
    assert main_text(page) == f"Ferry\n{article_text}"
    assert main_text(teaser) == ""


@pytest.mark.parametrize(
    "opening",
    ['<article class="post comments-open">', '<nav><a href="/">Home</a><article>'],
)
def test_keeps_article_containing_the_only_headline(opening):
    assert main_text(f"{opening}<h1>Ferry</h1><p>{A}</p></article>") == f"Ferry\n{A}"


def test_keeps_comments_in_highlighted_code():
    page = f'<article><p>{A}</p><pre><code>x = 1 <span class="token comment"># one</span></code></pre></article>'
    assert main_text(page) == f"{A}\nx = 1 # one"


def test_decodes_character_references_of_any_length():
    assert main_text(f"<p>&#{'1' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};") == "� A �"


@pytest.mark.parametrize("unfinished", ["<a ", "<!--", '<a href="', "</a ", "<?x "])
def test_drops_unterminated_markup_in_linear_time(unfinished):
    start_time = time.process_time()
    assert main_text(f"<article><p>{A} {unfinished * 50_000}") == A
    assert time.process_time() - start_time < 3
