"""Test wrapper induction and main text extraction. All test pages are synthetic."""

import html
import re
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from atrium.llm import queries
from atrium.llm.html import wrappers
from atrium.llm.html.article import extract_article
from atrium.llm.html.extraction import extract_main_text, learn_wrappers
from atrium.llm.html.markup import parse, tokens_of
from tests.llm.corpora import sort_rows, generate_text

BOILERPLATE_NOTICE = "This site keeps a long notice on every single page, and it is longer than some of its articles are."
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><p>{notice}</header><nav>{menu}</nav><main>"
    "<article><header><h1>{title}</h1></header>{body}<form>Rate this</form>"
    "<section id=comments><article>{noise}</article></section></article></main><aside>{noise}",
    "named": "<div class='page has-sidebar'><div class=top-menu>{menu}</div><div class=post-{key}><h1>{title}</h1>"
    "<div class=text>{body}<div class=ad>{noise}</div></div></div><div class=sidebar>{noise}</div></div>",
    "opaque": "<div class=xa>{menu}</div><div class=xb>{notice}</div><div class=xc><h1>{title}</h1>{body}"
    "<div class=xd>Tell a friend</div></div><div class=xe><div class=xf>{noise}</div><div class=xf>{noise}</div></div>",
    "bare": "<div>{menu}</div>{extra}<div>{notice}</div><div><h2>{title}</h2>{body}</div><div>Page {key}</div>",
    "table": "<table><tr><td>{notice}<tr><td>{menu}<td><b>{title}</b><br>{body}<tr><td>Small print</table>",
}


def infer_wrapper_text(*pages):
    wrapper = reduce(
        wrappers.generalise,
        (wrappers.build_page_wrapper(tokens_of(page), shared=()) for page in pages),
    )
    return "".join(map(str, wrappers.loads(wrappers.dumps(wrapper)).children))


def create_pages_df(spark, rows):
    columns = [
        pa.array(column, dtype)
        for column, dtype in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))
    ]
    df = spark.createDataFrame(
        pa.table(columns, ["page_id", "url", "html"])
    ).repartition(3)
    return df.selectExpr(
        "*", "'extra' AS text", "'extra' AS host", "'extra' AS wrapper"
    )


def test_mismatches_generalise_to_slots_optionals_and_repeated_groups():
    assert (
        infer_wrapper_text("<h1>Books</h1><p>a", "<h1>Books</h1><p>b")
        == "<h1>{constant}</><p>{slot}</>"
    )
    list_wrapper = infer_wrapper_text(
        "<ul><li>a</ul>", "<h2>New</h2><ul><li>b<li>c</ul>"
    )
    assert list_wrapper == "(<h2>{constant}</>)?<ul>(<li>{slot}</>)+</>"
    assert (
        infer_wrapper_text("<dt>a<dd>1", "<dt>b<dd>2<dt>c<dd>3", "")
        == "(<dt>{slot}</><dd>{slot}</>)*"
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<title>t</title><script>a='</p><p>x'</script><!-- <p>y --><P>a<b>b</b> &amp;lt;\n c<br>d",
            "ab &lt; c d",
        ),
        (
            '<p title="a > b">1 < 2 &#x1F600;&eacute;</p><p hidden>no</p><p>cut <a href="',
            "1 < 2 😀é cut",
        ),
        ("<head><meta charset=x>plain", "plain"),
        ("<nav>never closed<article><h1>a</h1><p>b</p></article>", "a b"),
        ("<nav>menu</nav><footer>only</footer>", ""),
        ("<div>" * 5000 + "deep<nav>menu</nav>" + "</span>" * 5000, "deep"),
        (
            "<div>" * 5000
            + "<div><a href=/>Home</a></div><article><h1>a</h1><p>b</article><div>notice",
            "a b",
        ),
        ("<h1>a</h1>" + "<div>b" * 5000, "a" + " b" * 5000),
    ],
    ids=range(8),
)
def test_handles_malformed_html(page, expected):
    assert extract_article(parse(page), None) == expected


def test_extracts_articles_across_layouts_and_edge_cases(spark):
    rows, expected = [], []
    for host, layout in LAYOUTS.items():
        for key in range(12):
            blocks = [
                " ".join(generate_text(key * 9 + part, 1 + 8 * key).split())
                for part in range(2 + key % 4)
            ]
            menu = "".join(
                f"<a href=/{word}>{word}</a> "
                for word in generate_text(key, 3 + key).split()
            )
            boilerplate = {
                "menu": menu,
                "noise": generate_text(-key, 30),
                "extra": "<div><p>Sale!</p></div>" * (key % 2),
            }
            body = "".join(f"<p>{block}</p>" for block in blocks[1:])
            page = layout.format(
                title=blocks[0],
                body=body,
                notice=BOILERPLATE_NOTICE,
                key=key,
                **boilerplate,
            )
            rows.append((len(rows), f"https://{host}.example/{key}", page))
            expected.append((*rows[-1][:2], " ".join(blocks)))
    edge_cases = [
        (None, None, "<p>a", "a"),
        (1, "nonsense", None, ""),
        (2, "//named.example", "", ""),
    ]
    edge_cases += [
        (3, "http://copies.example", "<div><h1>a</h1><div>b</div></div>", "a b")
    ] * 5
    edge_cases += [
        (4, "http://long.example", "<p>word</p>" * 50_000, " ".join(["word"] * 50_000))
    ]
    pages_df = create_pages_df(spark, rows + [row[:3] for row in edge_cases])
    assert sort_rows(extract_main_text(pages_df)) == sort_rows(
        expected + [(key, url, text) for key, url, _, text in edge_cases]
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_wrapper_size_is_bounded_for_host_without_template(spark):
    class_names = (
        [
            "".join(chr(97 + int(digit)) for digit in f"{key}{part:03}")
            for part in range(90)
        ]
        for key in range(20)
    )
    rows = [
        (1, "http://a.example", "".join(f"<p class=z{name}>x</p>" for name in names))
        for names in class_names
    ]
    pages_df = create_pages_df(spark, rows)
    (row,) = learn_wrappers(pages_df).collect()
    assert len(list(wrappers.loads(row.wrapper).walk())) <= 3
    assert {row.text for row in extract_main_text(pages_df).collect()} == {
        " ".join("x" * 90)
    }


@pytest.mark.parametrize(
    "frame, row, count",
    [
        ("<table>{}</table>", "<tr><td>{0}a<td>{0}b<td>{0}c", 60),
        ("{}", "<div>{0}</div>", 200),
    ],
)
def test_removes_boilerplate_from_large_pages(spark, frame, row, count):
    bodies = [
        frame.format("".join(row.format(f"w{key}x{line}") for line in range(count)))
        for key in range(9)
    ]
    articles = [
        f"<h1>Title {key}</h1><p>Lead {key}</p>{body}"
        for key, body in enumerate(bodies)
    ]
    pages = [
        f"<article>{article}<div class=xb>{BOILERPLATE_NOTICE}</div></article>"
        for article in articles
    ]
    assert all(
        len(list(wrappers.build_page_wrapper(tokens_of(page)).walk())) > 400
        for page in pages
    )
    pages_df = create_pages_df(
        spark, [(key, "http://a.example", page) for key, page in enumerate(pages)]
    )
    expected = (
        " ".join(re.sub("<[^>]*>", " ", article).split()) for article in articles
    )
    assert sort_rows(
        extract_main_text(pages_df).select("page_id", "text")
    ) == sort_rows(enumerate(expected))


def test_large_wrapper_preserves_rare_boilerplate_and_total_char_count(spark):
    rows = []
    expected = []
    notice_classes = {0: "xa", 1: "xa", 2: "xa", 3: "xb", 150: "xb", 299: "xb"}
    for key in range(300):
        names = [
            "".join(chr(97 + int(digit)) for digit in f"{key}{part}")
            for part in range(3)
        ]
        notice = (
            f"<div class={notice_classes[key]}>{BOILERPLATE_NOTICE}</div>"
            if key in notice_classes
            else ""
        )
        body = "".join(f"<p class=z{name}>{name}</p>" for name in names)
        rows.append(
            (
                key,
                "http://a.example",
                f"<article><div class=text>{body}</div>{notice}</article>",
            )
        )
        expected.append((key, " ".join(names)))
    pages_df = create_pages_df(spark, rows).coalesce(1).sortWithinPartitions("page_id")
    assert sort_rows(
        extract_main_text(pages_df).select("page_id", "text")
    ) == sort_rows(expected)
    terms = list(wrappers.loads(learn_wrappers(pages_df).first().wrapper).walk())
    assert len(terms) <= 12
    assert sum(term.chars for term in terms) == sum(
        len(re.sub("<[^>]*>", "", page)) for _, _, page in rows
    )


# Layouts with misleading class names, IDs and tags. The expected article is always `title`, `lead` and `more`.
MISLEADING_LAYOUTS = [
    "<div>{menu}</div><form><h1>{title}</h1><p>{lead}</p><p>{more}</p></form>",
    "<div>{menu}</div><form><h2>{title}</h2><div>{lead}</div><div>{more}</div></form>",
    "<div class=content-sidebar-wrap><div><h1>{title}</h1><p>{lead}<p>{more}</div><div class=sidebar>{noise}",
    "<article><h1>{title}</h1><p>{lead}</p><section id=related-work><p>{more}</p></section></article>",
    "<article><h1>{title}</h1><section id=binary-search><h2>{lead}</h2><p>{more}</p></section></article>",
    "<article><h1>{title}</h1><table><tr class=header><th>{lead}<tr><td>{more}</table></article>",
    "<article><h1>{title}</h1><pre><code>{lead} <span class=hljs-comment>{more}</span></code></pre></article>",
    "<article><header><h1>{title}</h1><p>{lead}</p></header><p>{more}</p></article>",
    "<header>{menu}</header><div><header><h1>{title}</h1></header><div class=x><p>{lead}<p>{more}</div></div>",
    "<article><h1>{title}</h1><p>{lead}</p><p>{notice}</p><p>{more}</p></article>",
    "<p>{notice}</p><div>{menu}</div><h1>{title}</h1><p>{lead}</p><p>{more}</p>",
    "<article><h1>{title}</h1><p>{lead}<p>{more}</p><div class=kommentare><p>{noise}</p></div></article>",
    "<div class=q>{menu}</div><div class=r><h1>{title}</h1><p>{lead}<p>{more}</p><div class=s>{thread}</div></div>",
    "<h1>{title}</h1><p>{lead}<p>{more}</p><div id=comments><p>"
    + "{noise} " * 30
    + "</div>",
]


def test_wrapper_overrides_misleading_names_regardless_of_row_order_and_partitioning(
    spark, sql_settings
):
    rows, expected = [], []
    for host, layout in enumerate(MISLEADING_LAYOUTS):
        for key in range(8):
            sizes = {"title": 5, "lead": 20, "more": 40}
            parts = {
                name: " ".join(generate_text(size + key, size).split())
                for name, size in sizes.items()
            }
            thread = "".join(
                f"<div class=t><b>u{key}{n}</b><p>{generate_text(n - key, 25)}</div>"
                for n in range(1 + key % 3)
            )
            boilerplate = {
                "menu": "<a href=/>Home</a> <a href=/shop>Shop</a>",
                "noise": generate_text(-key, 30),
                "thread": thread,
            }
            rows.append(
                (
                    100 * host + key,
                    f"http://h{host}.example",
                    layout.format(notice=BOILERPLATE_NOTICE, **parts, **boilerplate),
                )
            )
            expected.append((rows[-1][0], " ".join(parts.values())))
    pages_df = create_pages_df(spark, rows)
    reversed_df = create_pages_df(spark, rows[::-1]).repartition(5, "url")
    assert sort_rows(
        extract_main_text(pages_df).select("page_id", "text")
    ) == sort_rows(expected)
    assert sort_rows(learn_wrappers(reversed_df)) == sort_rows(learn_wrappers(pages_df))
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert sort_rows(
        extract_main_text(reversed_df).select("page_id", "text")
    ) == sort_rows(expected)


def test_query_returns_each_article(spark, medium_dir):
    def build_expected_row(row):
        inner_html = re.search("<article>(.*)</article>", row["html"], re.S)[1]
        text = " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.sub("</?b>", "", inner_html))
            ).split()
        )
        return row["page_id"], row["url"], text, len(text)

    expected = map(
        build_expected_row, pq.read_table(f"{medium_dir}/pages.parquet").to_pylist()
    )
    assert sort_rows(queries.page_texts(spark, medium_dir)) == sort_rows(expected)
