"""Tests for HTML parsing, exact tree CRF inference and extractor training on synthetic pages."""

import random
from itertools import product

import numpy as np
import pytest

from tailrace.frames import create_literal_df
from tailrace.llm import extraction
from tailrace.llm.dom import Forest
from tailrace.llm.tree_crf import Trees
from tests.llm.support import generate_text, records, add_conflicting_columns
from tests.support import rows_of


def page(seed):
    """Return ``(html, main_text)`` for a synthetic page with uninformative CSS class names."""
    rng = random.Random(seed)

    def random_text(max_words):
        return generate_text(rng.randint(1, max_words), rng.random())

    lines = [
        random_text(8),
        generate_text(40, seed),
        *(random_text(60) for _ in range(rng.randrange(6))),
    ]
    body = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line}" for line in lines[1:])
    menu = "".join(
        f"<li><a href='/'>{random_text(2)}</a>" for _ in range(rng.randint(2, 9))
    )
    comments = "".join(
        f"<div><p>{random_text(60)}</div>" for _ in range(rng.randrange(4))
    )
    tag = rng.choice(["div", "article"])
    html = f"<ul>{menu}</ul><div class=x1>{random_text(15)}</div><{tag}>{body}</{tag}>"
    return (
        f"{html}<div class=x2>{comments}</div><footer>{lines[1]}</footer>",
        "\n".join(lines),
    )


def make_pages_df(spark, rows):
    return create_literal_df(spark, rows, "html string, main_text string")


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, ""), ("<p>unlabelled", None), page(0)]
    return extraction.train_extractor(
        make_pages_df(spark, [*map(page, range(400)), *edge_cases]), max_pages=150
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&amp;lt;&#233;<br>e<P>f",
            ["a bc d &lt;é", "e", "f"],
        ),
        (
            '<title>t</title><script>"</p>"</script ><style>p{}</style><!-- <p>x -->y',
            ["y"],
        ),
        (
            '<p title="a > b">1 < 2 <svg/>or <svg><text>no</text></svg>3<![bad[]]>',
            ["1 < 2 or 3"],
        ),
        (
            "</div></p>a<table><tr><td>b<td>c<tr><td>d</table>e<p class='open",
            list("abcde"),
        ),
        ("a<!-- never closed <p>b", ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<a<a<a" * 100_000, []),
        (
            "<p>a <span hidden>x<span>y</span>z</span>b<a style='DISPLAY:none'>x<p>c",
            ["a b", "c"],
        ),
        ("<p><a class=sponsored>a</a> b</p>c <ins class=ad>d</ins>", ["a b", "c d"]),
        ("<div> <span class=ad>a <span>b</span></span>c</div>", ["a", "b", "c"]),
    ],
    ids=range(10),
)
def test_parses_html_into_text_blocks(html, blocks):
    assert Forest([html]).texts == blocks


def test_omitted_end_tags_produce_siblings():
    forest = Forest(["<ul><li><p>a<li>b</ul><p>c<p>d", "e"])
    assert forest.depth[forest.leaves].tolist() == [4, 3, 2, 2, 1]


@pytest.mark.parametrize(
    ("part", "is_furniture"),
    [
        ("<div class='adBox'>x</div>", True),
        ("<div class='addBox hasSidebar'>x</div>", False),
        ("<div class='post comments-open'>x</div>", False),
        ("<div class='comments comments-open'>x</div>", True),
        ("<div style='color: red; display: none'>x</div>", True),
        ("<div style='background: url(banner.png)'>x</div>", False),
        ("<section aria-label='Reader comments'>x</section>", True),
        ("<section aria-label='The search for water'>x</section>", False),
        ("<ins class='advert'>x</ins>", True),
        ("<article class='sponsored'>x</article>", True),
        ("<article class='sponsored'><h1>x</h1></article>", False),
    ],
)
def test_detects_boilerplate_from_attributes(part, is_furniture):
    forest = Forest([f"{part}<p>{generate_text(50)}"])
    assert forest.within(forest.furniture())[forest.leaves].tolist() == [
        is_furniture,
        False,
    ]


def test_bylines_distinguish_comment_threads_from_sibling_sections(spark):
    def generate_page_with_comments(seed):
        rng = random.Random(seed)
        lines, sections = [generate_text(5, seed)], []
        for is_thread in rng.sample([True, False, False], 3):
            texts = [
                generate_text(rng.randint(20, 60), rng.random())
                for _ in range(rng.randint(1, 3))
            ]
            byline = f"<div>{generate_text(2, seed)}</div>" * is_thread
            sections.append(
                f"<div>{''.join(f'<div>{byline}<p>{text}</div>' for text in texts)}</div>"
            )
            lines += [] if is_thread else texts
        return f"<h1>{lines[0]}</h1>{''.join(sections)}", "\n".join(lines)

    model = extraction.train_extractor(
        make_pages_df(spark, map(generate_page_with_comments, range(100)))
    )
    held_out_df = make_pages_df(
        spark, map(generate_page_with_comments, range(100, 200))
    )
    actual = records(extraction.extract_main_text(held_out_df, model))
    assert all(row["text"] == row["main_text"] for row in actual)


def test_sum_product_matches_brute_force():
    parent = np.array([-1, 0, 1, 1, 0, 4, 5, -1, 7])
    depth = np.array([0, 1, 2, 2, 1, 2, 3, 0, 1])
    scores, couplings = np.random.default_rng(0).normal(0, 2, (2, 9))
    node_states = np.array(list(product([0, 1], repeat=9)))
    edge_states = node_states * node_states[:, parent] * (parent >= 0)
    weights = np.exp(node_states @ scores + edge_states @ couplings)
    marginals = Trees(parent, depth).sum_product(scores, couplings)
    assert marginals.log_partition == pytest.approx(np.log(weights.sum()))
    assert marginals.on == pytest.approx(weights @ node_states / weights.sum())
    assert marginals.both_on == pytest.approx(weights @ edge_states / weights.sum())


def test_held_out_pages_are_extracted_exactly(spark, model):
    held_out_df = add_conflicting_columns(
        make_pages_df(spark, map(page, range(1000, 1200))), "text"
    )
    actual = records(extraction.extract_main_text(held_out_df, model))
    assert sum(row["text"] == row["main_text"] for row in actual) >= 198
    assert model.couplings.max() > 1


def test_handles_null_empty_deeply_nested_and_long_pages(spark, model):
    html, main_text = page(1)
    lines = [generate_text(30, n) for n in range(10_000)]
    long_html = html.replace("</h1>", "</h1>" + "".join(f"<p>{line}" for line in lines))
    long_text = main_text.replace("\n", "\n".join(["", *lines, ""]), 1)
    rows = [
        (None, ""),
        (None, ""),
        ("", ""),
        ("<div>" * 5000, ""),
        (long_html, long_text),
    ]
    actual = records(extraction.extract_main_text(make_pages_df(spark, rows), model))
    assert [row["text"] == row["main_text"] for row in actual] == [True] * 5


def test_label_by_markup_requires_exactly_one_article(spark):
    expected = {
        "<nav>m</nav><article><header>t</header><p>a<div class='ad'>x</div></article>": "t\na",
        "<article>a</article><div id=comments><article>c</article></div>": "a",
        "<article class='tag-social'>a<p hidden>x<p title='a hidden b'>b</article>": "a\nb",
        "<article>a</article><article>b</article>": None,
        None: None,
    }
    labelled_df = extraction.label_by_markup(
        make_pages_df(spark, [(html, "old") for html in expected])
    )
    assert dict(rows_of(labelled_df)) == expected


def test_empty_tables(spark):
    empty_model = extraction.train_extractor(make_pages_df(spark, []))
    assert (
        records(extraction.extract_main_text(make_pages_df(spark, []), empty_model))
        == []
    )
    assert rows_of(
        extraction.extract_main_text(make_pages_df(spark, [page(0)]), empty_model),
        "text",
    ) == [("",)]
