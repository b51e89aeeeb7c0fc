import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm import queries
from starmill.llm.page_trees import parse_page
from starmill.llm.style_tree import extract_main_text, build_style_tree
from starmill.session import create_local_df
from tests.llm.corpora import generate_prose

# Layouts without semantic tag or class names, so only cross-page comparison can separate content from boilerplate.
UNNAMED_LAYOUTS = [
    "<div class=a><h1>Site</h1>Welcome</div><div class=b><div class=c><h1>{title}</h1>{first}"
    "<div class=d>Tell your friends about us</div>{rest}</div><div class=e><p>{motto}</p></div></div>"
    "<div class=f>Visitor {number}</div>",
    "<div>{links}</div><div><h1>{title}</h1><div>{first}{rest}</div><div>{remarks}</div></div><div>{motto}</div>",
    "<table><tr><td>{motto}<tr><td>{links}<td><h1>{title}</h1>{first}{rest}<tr><td>Small print</table>",
    "<p class=x>{motto}</p><h1>{title}</h1>{first}{rest}<ul>{links}</ul><p class=y>Small print</p>",
    "<div class=t><h1>{title}</h1></div><div class=u><section>{first}</section><section>{rest}</section></div>{motto}",
    "<div class=v><h1>{title}</h1>{first}{rest}</div><div class=w>{flat_remarks}</div>",
]
NAMED_LAYOUT = """<html><head><title>Title</title><style>p{{}}</style></head><body class="has-sidebar"><form>
<header><h1>Site</h1></header><div role=navigation>{links}</div><div id=cookieNotice>{motto}</div>
<main><article><header><h1>{title}</h1></header>{first}<aside>{motto}</aside><script>x="<p>no"</script>
<div class="ad-slot">{motto}</div><p hidden>{motto}<!-- no -->{rest}<form>Sign up <input></form></article>
<section class=comments><article>{remarks}{remarks}</article></section></main><footer>{motto}</footer></form>"""


def page(layout: str, page_number: int) -> tuple[str, str]:
    title, *paragraphs = [
        generate_prose(f"{page_number} {i}", 1 if i == 0 else 3)
        for i in range(3 + page_number % 4)
    ]
    parts = {
        "title": title,
        "first": f"<p>{paragraphs[0]}</p>",
        "rest": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[1:]),
        "motto": generate_prose("motto", 30),
        "links": "".join(
            f"<li><a href=/{i}>{generate_prose(f'link {page_number} {i}', 1)}</a>"
            for i in range(4)
        ),
        "flat_remarks": "".join(
            f"<p>{generate_prose(f'remark {page_number} {i}', 2)}</p>" for i in range(9)
        ),
        "remarks": "".join(
            f"<div><p>{generate_prose(f'remark {page_number} {i}', 2)}</p></div>"
            for i in range(page_number % 7)
        ),
    }
    return layout.format(number=page_number, **parts), "\n\n".join([title, *paragraphs])


def extract_page_texts(spark, scratch, pages: list[tuple]) -> list[str]:
    pages_df = create_local_df(
        spark,
        [(i, *row) for i, row in enumerate(pages)],
        "page_id long, url string, html string",
    )
    return [
        row.text
        for row in sorted(extract_main_text(pages_df.repartition(3), scratch).collect())
    ]


def test_cross_page_comparison_extracts_article_without_semantic_markup(spark, scratch):
    pages = [
        (f"//s{i}.test/{n}", *page(layout, n))
        for i, layout in enumerate(UNNAMED_LAYOUTS)
        for n in range(9)
    ]
    assert extract_page_texts(spark, scratch, [row[:2] for row in pages]) == [
        row[2] for row in pages
    ]


def test_uses_semantic_markup_for_single_and_duplicate_pages(spark, scratch):
    markup, article = page(NAMED_LAYOUT, 6)
    pages = [
        ("https://one.test", markup),
        (None, markup),
        *[("https://user@Copies.test:80/a", markup)] * 30,
    ]
    assert set(extract_page_texts(spark, scratch, pages)) == {article}


def test_keeps_paragraph_shared_across_articles(spark, scratch):
    shared = generate_prose("shared", 2)
    pages = [
        (
            "http://a.test/",
            f"<div><p>{generate_prose(seed, 5)}<p>{shared}</div><div>{shared}</div>",
        )
        for seed in range(20)
    ]
    assert extract_page_texts(spark, scratch, pages) == [
        f"{generate_prose(seed, 5)}\n\n{shared}" for seed in range(20)
    ]


def test_removes_rotating_boilerplate_inside_article(spark, scratch):
    layout = "<div><p>{}</p><div class=q>{}</div></div>"
    pages = [
        (
            "http://a.test/",
            layout.format(
                generate_prose(seed, 5), generate_prose(f"offer {seed % 20}", 1)
            ),
        )
        for seed in range(200)
    ]
    assert extract_page_texts(spark, scratch, pages) == [
        generate_prose(seed, 5) for seed in range(200)
    ]


def test_extract_main_text_edge_cases(spark, scratch):
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav><article></article><footer>and a footer</footer>": "",
        "just  text &amp; more&#33; &lt;b&gt;\n": "just text & more! <b>",
        "<p>o<b>n</b>e<br>two<p><i>three</p></span>four": "one two\n\nthree\n\nfour",
        "<div class=sidebar-left><div class=menu>Home</div><div class=z><p>No headline</div></div>": "No headline",
        "<div>" * 3000 + "deep": "deep",
        "<p>word " * 20_000: "\n\n".join(["word"] * 20_000),
        "<![odd]><p>&#" + "9" * 5000 + ";": "�",
    }
    assert extract_page_texts(
        spark, scratch, [(None, markup) for markup in cases]
    ) == list(cases.values())
    assert extract_page_texts(spark, scratch, []) == []


@pytest.mark.parametrize(
    "markup, texts",
    [
        ("<p>one<!-- cut <p>off", ["one"]),
        ('<p>one<a href="/cut', ["one"]),
        ("<p>one<a href='/cut", ["one"]),
        ("<p>one<div cla", ["one"]),
        ("<p>one < two &amp", ["one < two &"]),
        ("<p>one</br>two", ["one two"]),
        ("<div>one</p>two</div>", ["one", "two"]),
        ("<p>one<noframes>no</noframes><datalist><option>no</datalist>", ["one"]),
        (
            "<pre>x = 1 <span class=comment># why</span></pre><p><span class=comment>no</span>",
            ["x = 1 # why"],
        ),
    ],
)
def test_strips_truncated_and_stray_markup_without_losing_text(markup, texts):
    assert [block.text for block in parse_page(markup, "site")[1]] == texts


def test_extracts_articles_from_sample_pages(spark, data_dir):
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    rows = (
        queries.main_texts(spark, data_dir).join(pages_df, ["page_id", "url"]).collect()
    )
    assert len(rows) == pages_df.count()
    for row in rows:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", row.html, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        assert row.text == "\n\n".join(filter(None, texts)) and row.n_chars == len(
            row.text
        )


def test_computes_node_entropies(spark):
    style_rows = [(1, style, 0, 0) for style in (7, 7, 8, 9)]
    text_rows = [(1, 20, 10, 6)] * 3 + [(1, 21, 5, 5)]
    features_df = create_local_df(
        spark,
        style_rows + text_rows,
        "node long, feature long, chars long, plain_chars long",
    )
    node = build_style_tree(features_df).first()
    entropy = -(0.5 * math.log(0.5, 4) + 2 * 0.25 * math.log(0.25, 4))
    assert tuple(node) == pytest.approx((1, 4, 3, entropy, 18 * math.log(3), 35, 23))


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< </ <! <![ > /> p div li td tr h1 a svg script -- &# x " = hidden'.split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_parses_into_valid_tree(tokens):
    nodes, blocks = parse_page("".join(tokens), "site")
    assert all(node.parent in nodes[:i] for i, node in enumerate(nodes) if i)
    assert all(block.node in nodes and block.text for block in blocks)
