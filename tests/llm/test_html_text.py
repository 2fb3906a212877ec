"""Tests for HTML text block extraction and classification, using synthetic pages."""

import html
import re

import pytest

from tastemill.errors import EmptyInputError
from tastemill.llm import queries
from tastemill.llm.corpus import SCHEMAS
from tastemill.llm.html_blocks import blocks
from tastemill.llm.html_text import BlockClassifier
from tastemill.llm.labelled_pages import labelled_pages
from tests.comparing import collect_sorted_tuples
from tests.llm import plain

LINES = [
    plain.generate_text(0, 6),
    plain.generate_text(1, 70),
    "Yes.",
    plain.generate_text(2, 25),
    plain.generate_text(3, 4),
]
ARTICLE = f"<h1>{LINES[0]}</h1>" + "".join(f"<p>{line}" for line in LINES[1:])
LINKS = "".join(f'<a href="/{n}">{plain.generate_text(n, 2)}</a> ' for n in range(6))
ASIDE = plain.generate_text(9, 30)


@pytest.fixture(scope="module")
def extract(spark, table):
    classifier = BlockClassifier.fit(labelled_pages(spark))

    def extract_texts(pages: list) -> list[str]:
        df = table(
            [(page_id, None, page) for page_id, page in enumerate(pages)],
            SCHEMAS["pages"],
        )
        return [
            row[1]
            for row in collect_sorted_tuples(
                classifier.extract(plain.with_clashing_columns(df)), "page_id", "text"
            )
        ]

    return extract_texts


def test_sample_report_matches_article_text(spark, sample_dir, sample):
    report = plain.collect_by_key(queries.main_texts(spark, sample_dir), "page_id")
    assert len(report) == len(sample("pages"))
    for page in sample("pages"):
        parts = re.split(
            r"</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page["html"], re.S)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part.replace("<b>", "")).split())
                    for part in parts
                ),
            )
        )
        assert tuple(report[page["page_id"]])[1:] == (page["url"], text, len(text))


def test_extracts_text_from_unseen_layouts(extract):
    pages = [
        f'<body class="sidebar"><form><nav>{ASIDE}</nav><article>{ARTICLE}</article></form>',
        f'<div class="has-sidebar"><div id="mainContent">{ARTICLE}</div><div class="sideBox"><p>{ASIDE}</div></div>',
        f'<main>{ARTICLE}<section class="user-comments"><article><p>{ASIDE * 9}</article></section></main>',
        f'<div class="x1">{LINKS}</div><div class="x2">{ARTICLE}</div><div class="x3"><p>{ASIDE}<p>{LINKS}</div>',
        f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>{plain.generate_text(8, 7)}</table>",
        f'<article>{ARTICLE}<p class="promo">{ASIDE}<div hidden>{ASIDE}</div><div>{LINKS}</div></article>',
        f'<article class="post tag-social">{ARTICLE}</article><article class="comment"><p>{ASIDE}</article>',
        f'<div>{ARTICLE}</div><div class="entry"><p>{plain.generate_text(8, 12)}</div>',
    ]
    assert extract(pages) == ["\n".join(LINES)] * len(pages)


def test_handles_edge_case_pages(extract):
    long_page = "<article>" + "<div>" * 5000 + f"<p>{LINES[3]}" * 5000
    pages = [
        None,
        "",
        f"<![odd]><nav>&#{'1' * 5000};</nav>" + "<a " * 50_000,
        f"<nav>{LINKS}</nav>",
    ]
    pages += [ASIDE, ASIDE, f"</p></div><article><p>{ASIDE}<!-- cut", long_page]
    assert extract(pages) == [
        "",
        "",
        "",
        "",
        ASIDE,
        ASIDE,
        ASIDE,
        "\n".join([LINES[3]] * 5000),
    ]
    assert extract([]) == []


def test_blocks_decode_entities_and_merge_inline_markup():
    page = '<title>t</title><script>"</p>"</script><p> a&amp;lt;\n b<b>c</b>&#233;&nbsp;<br>d <a href="/">e</a></p>'
    assert [(block["text"], block["link_density"]) for block in blocks(page)] == [
        ("a&lt; bcé", 0),
        ("d e", 0.5),
    ]


def test_tree_classifies_using_only_adjacent_block_features(table):
    pages = [
        (n, "", f"<p>x{n}<p>a{n}<p>{LINKS}<p>b{n}<p>c{n}", f"b{n}") for n in range(4)
    ]
    labelled = table(pages, f"{SCHEMAS['pages']}, text string")
    classifier = BlockClassifier.fit(labelled)
    assert classifier.tree.feature.startswith("previous_")
    assert collect_sorted_tuples(
        classifier.extract(labelled), "text"
    ) == collect_sorted_tuples(labelled, "text")
    with pytest.raises(EmptyInputError):
        BlockClassifier.fit(labelled.limit(0))
