import html
import math
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosswind.llm import extraction, queries
from crosswind.llm.dom import Page
from crosswind.llm.style_nodes import parse_page
from tests.compare import collect_sorted_rows
from tests.llm.corpus import sort_rows, prose, stored_rows

MENU = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(6))
LAYOUTS = {
    "semantic": """<body class="has-sidebar"><header><h1>The Site</h1><nav><ul>{menu}</ul></nav></header>
        <div class="cookie-bar">We use cookies.</div><main><article><header><h1>{title}</h1></header>{paragraphs}
        <div class="share">Share this</div></article><section id="comments"><article><p>{other}</p><p>{other}</p>
        </article></section></main><aside>{advert}</aside><form><label>Search</label></form><footer>Imprint</footer>""",
    "nameless": """<div><div><ul>{menu}</ul></div><div>{advert}</div><div><h1>{title}</h1>{paragraphs}</div>
        <div><div><p>{advert}</p></div><div><p>{other}</p></div></div><div>All rights reserved.</div></div>""",
    "numbered": """<div class="c1">Welcome to our site</div><div class="c2 post-{number}"><h1>{title}</h1>
        <div class="c3">{paragraphs}<p class="c9">Sign up for our letter today.</p></div><div class="c4">{advert}</div>
        </div><div class="c5"><p>A long legal notice that never changes at all.</p></div>""",
    "table": """<form><table><tr><td>Welcome<tr><td><ul>{menu}</ul><td><h1>{title}</h1>{paragraphs}<td>{advert}
        <tr><td>All rights reserved.</table></form>""",
}


def site(layout, num_pages, host=None):
    """Yield (url, html, expected text) for synthetic pages on one host. Some paragraphs repeat across articles."""
    for page in range(num_pages):
        title = prose(f"title {page}", 5)
        blocks = [prose(f"{page} {i}", 40) for i in range(2 + page % 4)] + [
            "A stock phrase."
        ] * (page % 2)
        fields = {
            "menu": MENU,
            "number": page,
            "advert": prose(f"ad {page}", 9),
            "other": prose(-page - 1, 30),
        }
        source = LAYOUTS[layout].format(
            title=title,
            paragraphs="".join(f"<p>{text}</p>" for text in blocks),
            **fields,
        )
        yield f"https://{host or layout}-{num_pages}.example/{page}", source, "\n".join(
            [title, *blocks]
        )


def make_pages_df(spark, cases):
    rows = [
        (page_id, url, source, "extra", "extra")
        for page_id, (url, source, _) in enumerate(cases)
    ]
    return spark.createDataFrame(
        rows, "page_id long, url string, html string, text string, site string"
    ).coalesce(2)


def assert_extracted(spark, cases, **options):
    actual = collect_sorted_rows(
        extraction.extract_main_text(make_pages_df(spark, cases), **options)
    )
    assert [row[1:] for row in actual] == [(url, text) for url, _, text in cases]


def test_extracts_articles_from_every_layout(spark):
    single_page_cases = [
        case for layout in ("semantic", "nameless", "table") for case in site(layout, 1)
    ]
    assert_extracted(
        spark,
        [case for layout in LAYOUTS for case in site(layout, 12)] + single_page_cases,
    )


def test_salting_skewed_layout_preserves_extracted_text(spark):
    assert_extracted(
        spark, [*site("semantic", 30), *site("table", 2)], pages_per_lane=4
    )


def test_entropy_removes_boilerplate_without_markup_hints(spark):
    assert_extracted(
        spark,
        [*site("numbered", 8), *site("nameless", 8), *site("semantic", 8)],
        trust_markup=False,
    )


def test_node_importance_matches_style_and_content_entropy(spark):
    sources = [
        f"<div>{'<p>text %d</p>' % page}{'<p>twice</p>' * (page % 2)}</div><h2>fixed</h2>"
        for page in range(4)
    ]
    parsed_df = extraction.parse_pages(
        make_pages_df(spark, [("//one.example", source, "") for source in sources])
    )
    tree = {
        row.node: row for row in extraction.build_site_style_tree(parsed_df).collect()
    }
    root, div, paragraph, heading = (
        tree[node.node] for node in parsed_df.first().nodes
    )

    assert root.presentation == pytest.approx(0)
    assert div.presentation == pytest.approx((1 - 0.9**2) * math.log(2, 4))
    assert paragraph.content == 1
    assert heading.content == pytest.approx(
        (1 - math.log(4, 7)) / (1 - math.log(2, 7) / 5)
    )


def test_handles_edge_case_pages(spark):
    duplicate_page = next(site("nameless", 1, host="copies"))
    long_text = prose(1, 150_000)
    cases = [
        ("https://odd.example/null", None, ""),
        ("https://odd.example/empty", "", ""),
        (None, "<p>No address</p>", "No address"),
        ("not a url", "Just text", "Just text"),
        (
            "https://bare.example",
            '<nav>Menu</nav><article></article><div class="ad">Buy</div>',
            "",
        ),
        ("https://long.example", f"<p>{long_text}", long_text),
        ("https://deep.example", "<div>" * 3000 + "At the bottom", "At the bottom"),
        *[duplicate_page] * 9,
    ]
    assert_extracted(spark, cases)


def test_preserves_article_content_outside_largest_subtree(spark):
    first, second = prose(1, 200), prose(2, 200)
    body = f"<div class='body'><p>{first}<p>{second}</div>"
    cases = {
        f"{body}<div class='post'><h1>Title</h1><p>Short</div>": [
            first,
            second,
            "Title",
            "Short",
        ],
        f"<h1>Title</h1>{body}<table><tr><td>1<td>2</table><p class='end'>End": [
            "Title",
            first,
            second,
            *"12",
            "End",
        ],
        f"<div id=site-header><h1>Site</h1></div><h2 class=t><a name=top>Title</h2>{body}": [
            "Title",
            first,
            second,
        ],
        f"<form>{body}</form>": [first, second],
    }
    assert_extracted(
        spark, [(None, source, "\n".join(blocks)) for source, blocks in cases.items()]
    )


def test_preserves_duplicates_and_null_ids_and_handles_empty_input(spark):
    pages_df = spark.createDataFrame(
        [(None, "//a.example", "<p>x")] * 2, "page_id long, url string, html string"
    )
    assert (
        collect_sorted_rows(extraction.extract_main_text(pages_df))
        == [(None, "//a.example", "x")] * 2
    )
    assert extraction.extract_main_text(pages_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a &amp;lt; b&#33; &copy;\n\t c<b>d</b> </p>", ["a &lt; b! © cd"]),
        (
            "<P>one<BR/>two<p>three<li>four</ul></div>five",
            ["one", "two", "three", "fourfive"],
        ),
        (
            '<script>a="</p>"</script><style>p{}</style><title>t</title>x<!-- <p>y -->z',
            ["xz"],
        ),
        ('<p title="a > b">1 < 2 and 3 > 2', ["1 < 2 and 3 > 2"]),
        (
            'a<span hidden>b</span>c<div style="display: none"><p>d</div><svg/>e<button>f</button>',
            ["ac", "e"],
        ),
        ("<div>before<p>inside</p>after</div>", ["before", "inside", "after"]),
        ("one</p>two", ["one", "two"]),
        ("kept<script>never closed", ["kept"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=range(9),
)
def test_parses_text_blocks_from_malformed_markup(source, blocks):
    assert [text for _, text in Page(source).blocks] == blocks


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", '<a b="', "<script>", "</b>", "<", "<p x=' "]
)
def test_parses_unterminated_markup_in_linear_time(piece):
    start_time = time.process_time()
    parse_page(piece * 100_000, 0, True)
    assert time.process_time() - start_time < 5


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &x\u00a0",
                *"div p td a br svg hidden <div> </div> <li> </p>".split(),
            ]
        )
    )
)
def test_parses_arbitrary_markup_into_valid_tree(fragments):
    nodes, blocks = parse_page("".join(fragments), 0, True)
    assert all(node.parent < i for i, node in enumerate(nodes))
    assert sum(node.chars for node in nodes) == sum(len(text) for _, text in blocks)


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(source):
        fragments = re.split(
            r"</?(?:h1|p|br)>", re.search(r"(?s)<article>(.*)</article>", source)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("</?b>", "", fragment)).split())
            for fragment in fragments
        )
        return "\n".join(filter(None, blocks))

    pages = stored_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(source), len(extract_article(source)))
        for page_id, url, source in pages
    ]
    assert collect_sorted_rows(queries.main_texts(spark, sample_dir)) == sort_rows(
        expected
    )
