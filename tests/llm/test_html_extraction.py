import html
import random
import re
from functools import reduce
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from gaugelake.llm import corpus, dom, queries, wrappers
from gaugelake.llm.html_extraction import extract_main_text, induce_wrappers
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.samples import prose, with_conflicting_columns


@pytest.fixture
def pages(spark):
    schema = StructType.fromDDL("page_id long, url string, html string")
    return lambda rows: with_conflicting_columns(
        make_df(spark, rows, schema).repartition(5)
    )


def article(page_id):
    return [prose(20, seed=100 * page_id + line) for line in range(1 + page_id % 4)]


def make_unmarked_page(page_id):
    """Build a synthetic page with no semantic hints in its markup and more boilerplate than article text."""
    paragraphs = "".join(f"<p>{line}</p>" for line in article(page_id))
    teaser = f"<h3>Today</h3><span>tip {page_id}</span>" if page_id % 2 else ""
    return (
        f"<div>{prose(300, seed=-1)}</div><div><div>{teaser}<a href='/{page_id}'>{prose(90, seed=page_id)}</a></div>"
        f"<div><h1>Story {page_id}</h1>{paragraphs}<p>Tell your friends!</p></div></div><div>Visitor {page_id}</div>"
    )


def alone(markup):
    return wrappers.get_main_text(dom.parse(markup), None)


@pytest.mark.parametrize(
    "markup, text",
    [
        ("", ""),
        ("bare &amp; simple &lt;b&gt; 1 < 2 &#x1F642;", "bare & simple <b> 1 < 2 🙂"),
        (
            "<p>un<b>broken</b>\n\t word<br>next<p>second</div></i>",
            "unbroken word next second",
        ),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>no --><P TITLE='a>b'>yes",
            "yes",
        ),
        (
            "<header>site</header><article><header><h1>head</h1></header>body<form>mail</form></article>",
            "head body",
        ),
        (
            "<main><p>a<span class='ad'>buy</span><div id=comments><p>first!</div><p hidden>x<p>b</main>",
            "a b",
        ),
        (
            "<form><div class='has-sidebar'><nav>menu</nav><main><ul><li>a<li>b</ul></main></div></form>",
            "a b",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table></article><script>cut off",
            "a b c",
        ),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(9),
)
def test_extracts_text_without_wrapper(markup, text):
    assert alone(markup) == text


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=content-sidebar-wrap><div>{head}{body}</div><div class=sidebar>side</div></div>",
        "<form><div class=menu>menu</div><div>{head}{body}</div></form>",
        "<div>{head}{body}</div><div><article><a href=/next>another story</a></article></div>",
        "<header>site</header><div><header>{head}</header>{body}</div>",
        "<article>{head}{body}<section><article><p>first!</article><article><p>second!</article></section></article>",
        "<article>{head}{body}<div class=commentList><p>nice</div><div id=adSlot>buy</div></article>",
        "<article>{head}<video>Your browser is too old.</video>{body}</article>",
        "<article><article>{head}{body}</article></article>",
    ],
    ids=range(8),
)
def test_extracts_article_from_misleading_markup(layout):
    def build_dom(page_id):
        return dom.parse(
            layout.format(
                head=f"<h1>Story {page_id}</h1>",
                body=f"<p>{prose(40, seed=page_id)}</p>",
            )
        )

    wrapper = reduce(
        wrappers.merge,
        (wrappers.build_page_wrapper(build_dom(page_id)) for page_id in range(4)),
    )
    assert (
        wrappers.get_main_text(build_dom(0), wrapper)
        == wrappers.get_main_text(build_dom(0), None)
        == f"Story 0 {prose(40, seed=0)}"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ p div li main script <!-- --> = ' &amp x".split()
            + [" ", "<p>", "<div>"]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_text(parts):
    text = alone("".join(parts))
    assert text == " ".join(text.split())


def test_tree_matching_preserves_hierarchy_and_sibling_order():
    def get_match_size(left, right):
        return wrappers.match(
            *(
                wrappers.build_page_wrapper(dom.parse(markup))
                for markup in (left, right)
            )
        )[0]

    assert (
        get_match_size(
            "<nav></nav><div><h1></h1></div><ul></ul>",
            "<div><h1></h1></div><ol></ol><ul></ul>",
        )
        == 4
    )
    assert (
        get_match_size("<ul></ul><div><h1></h1></div>", "<div><h1></h1></div><ul></ul>")
        == 3
    )
    assert get_match_size("<div><h1></h1></div>", "<section><h1></h1></section>") == 1


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_induces_wrapper_from_pages_of_same_host(pages, broadcast_bytes):
    pages_df = pages(
        [
            (
                n,
                f"https://{'NEWS' if n % 2 else 'news'}.example:80/{n}",
                make_unmarked_page(n),
            )
            for n in range(40)
        ]
    )
    wrappers_df = induce_wrappers(pages_df, fan_in=2)
    assert_rows_equal(wrappers_df.select("host", "pages"), [("news.example", 40)])
    with mock.patch.object(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes):
        extracted_df = extract_main_text(pages_df, wrappers_df)
    assert_rows_equal(
        extracted_df.select("page_id", "text"),
        [(n, " ".join([f"Story {n}", *article(n)])) for n in range(40)],
    )
    assert alone(make_unmarked_page(0)) == prose(300, seed=-1)


@pytest.mark.parametrize("tag", ["p", "div"])
@pytest.mark.parametrize("stories", ["abc", "aaa"])
def test_large_article_keeps_all_blocks_even_with_duplicate_pages(tag, stories):
    def build_large_article(story):
        return dom.parse(
            "<article>" + "".join(f"<{tag}>{story}{n}</{tag}>" for n in range(1500))
        )

    wrapper = reduce(
        wrappers.merge,
        (wrappers.build_page_wrapper(build_large_article(story)) for story in stories),
    )
    assert wrappers.get_main_text(build_large_article("a"), wrapper) == " ".join(
        f"a{n}" for n in range(1500)
    )


def extract_texts_with_wrapper(html_pages):
    wrapper = reduce(
        wrappers.merge,
        (wrappers.build_page_wrapper(dom.parse(markup)) for markup in html_pages),
    )
    return [wrappers.get_main_text(dom.parse(markup), wrapper) for markup in html_pages]


@pytest.mark.parametrize("shifted", [False, True])
def test_removes_all_boilerplate_from_large_template(pages, shifted):
    boilerplate = "".join(f"<div>Standing sentence {n}.</div>" for n in range(2500))

    def make_page(page_id):
        extra = f"<div>Offer {page_id}</div>" * (page_id % 3 * shifted)
        return make_unmarked_page(page_id).replace(
            prose(300, seed=-1), extra + boilerplate + extra
        )

    extracted_df = extract_main_text(
        pages([(n, f"https://news.example/{n}", make_page(n)) for n in range(8)])
    )
    assert_rows_equal(
        extracted_df.select("page_id", "text"),
        [(n, " ".join([f"Story {n}", *article(n)])) for n in range(8)],
    )


def test_removes_boilerplate_at_any_position_in_article():
    before, between, after = (
        "".join(f"<p>{word} {n}</p>" for n in range(20))
        for word in ("top", "mid", "end")
    )
    html_pages = [
        f"<article>{before}<p>first {n}</p>{between}<p>second {n}</p>{after}</article>"
        for n in range(4)
    ]
    assert extract_texts_with_wrapper(html_pages) == [
        f"first {n} second {n}" for n in range(4)
    ]


def test_page_specific_elements_are_extracted_but_pruned_from_wrapper(pages):
    layout = (
        "<article><p>Welcome!</p><p>story {0}</p><div id={1}>box {0}</div></article>"
    )
    pages_df = pages(
        [
            (n, "https://news.example/", layout.format(n, "x" * (n + 1)))
            for n in range(30)
        ]
    )
    wrappers_df = induce_wrappers(pages_df, fan_in=2)
    assert wrappers.Slot.from_json(wrappers_df.first().wrapper).size == 3
    expected = [(n, f"story {n} box {n}") for n in range(30)]
    assert_rows_equal(
        extract_main_text(pages_df, wrappers_df).select("page_id", "text"), expected
    )


@pytest.mark.parametrize("seed", range(20))
def test_tree_matching_finds_maximum_mapping(seed):
    rng = random.Random(seed)

    def make_random_html(widths):
        tags = (
            rng.choices(["div", "section", "ul"], k=rng.randrange(widths[0]))
            if widths
            else []
        )
        return "".join(
            f"<{tag}>{rng.randrange(2)}{make_random_html(widths[1:])}</{tag}>"
            for tag in tags
        )

    def compute_max_match_size(left, right):
        row = [0] * (len(right.children) + 1)
        for left_child in left.children:
            prev_row, row = row, [0]
            for j, right_child in enumerate(right.children):
                row.append(
                    max(
                        row[j],
                        prev_row[j + 1],
                        prev_row[j] + compute_max_match_size(left_child, right_child),
                    )
                )
        return (row[-1] + 1) * (left.label == right.label)

    left, right = (
        wrappers.build_page_wrapper(dom.parse(make_random_html([120, 4, 3])))
        for _ in range(2)
    )
    assert wrappers.match(left, right)[0] == compute_max_match_size(left, right)


def test_edge_case_rows(pages):
    long_text = prose(100_000, seed=1)
    duplicate_html = "<nav>menu</nav><article><h1>same</h1><p>story</p></article>"
    rows = [
        (1, "http://a.example/", None, ""),
        (2, None, "<p>é🙂</p>", "é🙂"),
        (None, "no url", "<nav>menu</nav>", ""),
        (
            3,
            "http://a.example/",
            f"<article><p>{long_text.replace(' ka ', ' ka</p><p>')}</article>",
            long_text,
        ),
        *[(4, "http://copies.example/", duplicate_html, "same story")] * 5,
    ]
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    assert_rows_equal(extract_main_text(pages([row[:3] for row in rows])), expected)


def test_empty_input(pages):
    assert extract_main_text(pages([])).collect() == []


def test_query_on_sample_pages(spark, medium_dir):
    expected = []
    for page in spark.read.parquet(f"{medium_dir}/pages.parquet").collect():
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows_equal(queries.html_main_text(spark, medium_dir), expected)
