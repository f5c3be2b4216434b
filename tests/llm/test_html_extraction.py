"""Tests that the CRF matches brute force and extracts articles from unseen layouts. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from spendloom.llm import queries
from spendloom.llm.chain_crf import FEATURE_SLOTS, ChainCrf, LabelledChains
from spendloom.llm.html_blocks import parse_leaf_blocks
from spendloom.llm.html_extraction import (
    Extractor,
    generate_synthetic_pages,
    extract_text,
    train_extractor,
)
from spendloom.llm.html_features import JOINT_KINDS
from spendloom.llm.html_names import Lexicon
from spendloom.llm.page_labels import composed_page, marked_main_text
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpora import (
    collect_and_check_collisions,
    generate_text,
    read_table_rows,
    with_colliding_columns,
)

FIRST, SECOND, OTHER, RANT = (
    " ".join(generate_text(seed, n_words).split())
    for seed, n_words in enumerate((60, 36, 12, 240))
)
LINKS = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/shop>Shop</a></ul>"
ARTICLE = f"Title\n\n{FIRST}\n\n{SECOND}"

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1></header>
        <p>{FIRST}<div class="ad-slot">{OTHER}</div><p>{SECOND}<footer>{OTHER}</footer></article>
        <section id=comments><article><p>{RANT}</p></article></section></main><aside><p>{OTHER}</aside>""",
    "class names": f"""<body class="has-sidebar"><div id=cookieBanner><p>{OTHER}<button>OK</button></div>
        <div class="wrap with-sidebar"><div class="post"><h2>Title</h2><div class="entry-content"><p>{FIRST}</p>
        <form><label>Mail</label><input><p>{OTHER}</p></form><p>{SECOND}</p></div></div>
        <div class="user-comments"><div class=body>{RANT}</div></div></div><div class=site-footer>{OTHER}</div>""",
    "meaningless markup": f"""<div class=x1>{LINKS}</div><div class=x2><div class=x3><h1>Title</h1><div>{FIRST}</div>
        <div>{SECOND}</div></div><div class=x4><h3>More</h3>{LINKS}</div></div><div class=x5>&copy; 2024 Acme</div>""",
    "table": f"""<table><tr><td><a href=/>Home</a> | <a href=/b>Back</a><tr><td>{LINKS}<td><h1>Title</h1><p>{FIRST}
        <p>{SECOND}<tr><td>&copy; Acme</table>""",
    "all in a form": f"""<form><nav>{LINKS}</nav><div id=content><h1>Title</h1><p>{FIRST}<p>{SECOND}</div>
        <footer>{OTHER}""",
    "styling names": f"""<div class="site-wrapper nav-closed"><nav>{LINKS}</nav><div class="rich-text">
        <h1 class=page-title>Title</h1><p class=lead-text>{FIRST}<ul class=bullet-list><li>{SECOND}</ul></div></div>""",
    "unmarked comments": f"""<div class=q7><p>{OTHER}</div><div class=k2>{LINKS}</div><div class=z1><div class=m4>
        <h1>Title</h1><p>{FIRST}<div class=b8><a href=/buy>{OTHER}</a></div><p>{SECOND}</div><div class=r5>
        <div class=t3><b>kim</b><p>{RANT}</div><div class=t3><b>lee</b><p>{OTHER}</div></div></div>""",
}

ANCHORS = (
    "intro",
    "related-work",
    "discussion",
    "binary-search",
    "social-policy",
    "Legal_status",
    "side-effects",
)
SECTIONS = (
    '<section id="{anchor}"><h2>{heading}</h2><p>{text}</p></section>',
    '<section id="{anchor}"><p>{heading}</p><p>{text}</p></section>',
    '<div class="section" id="{anchor}"><h2>{heading}</h2><p>{text}</p></div>',
    '<h2 id="{anchor}">{heading}</h2><p>{text}</p>',
    '<h3><span class="headline" id="{anchor}">{heading}</span></h3><p>{text}</p>',
)
TRAILING_BOILERPLATE = (
    "",
    f"<section id=comments><h2>Comments</h2><p>{RANT}</p></section>",
    f"<section id=discussion><h2>Discussion</h2><div class=comment><b>kim</b><p>{RANT}</div></section>",
    f"<section id=related><h2>Related</h2>{LINKS}</section>",
    f'<div class="related-links"><h3>Read on</h3>{LINKS}</div><div class=newsletter-box><p>{OTHER}</div>',
)


def make_sectioned_pages() -> dict[str, str]:
    """Map article HTML to expected text. Anchors contain boilerplate keywords; some pages end in real boilerplate."""
    sections = [
        dict(
            anchor=anchor,
            heading=anchor.title(),
            text=generate_text(len(anchor), 12) + f" {SECOND}",
        )
        for anchor in ANCHORS
    ]
    text = "\n\n".join(
        [
            "Title",
            *(section[key] for section in sections for key in ("heading", "text")),
        ]
    )
    bodies = (
        "".join(map(template.format_map, sections)) + boilerplate
        for template in SECTIONS
        for boilerplate in TRAILING_BOILERPLATE
    )
    return {
        f"<nav>{LINKS}</nav><article><h1>Title</h1>{body}</article><footer>{OTHER}": text
        for body in bodies
    }


@pytest.fixture(scope="module")
def model(spark) -> Extractor:
    return train_extractor(generate_synthetic_pages(spark))


def path_score(model: ChainCrf, chain: list[tuple], labels: tuple[int, ...]) -> float:
    steps = zip(chain, (0, *labels), labels)
    return sum(
        model.transitions[transition_type, prev_label, label]
        + label * model.weights[feature_ids].sum()
        for (feature_ids, transition_type, _), prev_label, label in steps
    )


def test_viterbi_and_gradient_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    model = ChainCrf(rng.normal(size=FEATURE_SLOTS), rng.normal(size=(2, 2, 2)))
    chains = [
        [(list(rng.choice(6, 2, False)), *rng.integers(2, size=2)) for _ in range(n)]
        for n in (1, 3, 6, 6)
    ]

    def log_likelihood() -> float:
        total = 0
        for chain in chains:
            scores = {
                labels: path_score(model, chain, labels)
                for labels in product((0, 1), repeat=len(chain))
            }
            features, transition_types, labels = zip(*chain)
            assert tuple(model.viterbi(features, transition_types)) == max(
                scores, key=scores.get
            )
            total += scores[labels] - np.logaddexp.reduce(list(scores.values()))
        return total

    for params, gradients in zip(
        (model.weights, model.transitions), LabelledChains(chains).gradient(model)
    ):
        for index in range(8):
            baseline = log_likelihood()
            params.flat[index] += 1e-7
            assert (log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradients.flat[index], abs=1e-4
            )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a &amp;lt; b&nbsp;\n c<br>d<b>e</b>&#233;&#x1F600;<p> <p>AT&T",
            ["a &lt; b c deé😀", "AT&T"],
        ),
        (
            '<title>t</title><script>x="</p><p>no"</script><style>p{}</style><!-- <p>no -->yes',
            ["yes"],
        ),
        (
            '<div>a<p hidden>no</p><p style="display: none">no<p>b</i></p>c</div></div>',
            ["a", "b", "c"],
        ),
        ('<p>1 < 2 <![odd]> ok<p>cut <a href="/of', ["1 < 2 ok", "cut"]),
        ("<p>a &# b<p>c &#; d", ["a &# b", "c &#; d"]),
    ],
)
def test_block_parser_decodes_entities_and_handles_malformed_html(page, blocks):
    assert [block.text for block in parse_leaf_blocks(page)] == blocks


def test_extracts_article_from_handwritten_layouts(spark, model):
    result = extract_text(
        make_df(spark, LAYOUTS.items(), "layout string, html string"), model
    )
    assert {row.layout: row.text for row in result.collect()} == dict.fromkeys(
        LAYOUTS, ARTICLE
    )


def test_keeps_sections_regardless_of_anchor_and_removes_boilerplate(model):
    pages = make_sectioned_pages()
    assert {page: model.main_text(page) for page in pages} == pages


def test_learns_class_name_semantics_from_labels(spark):
    def make_labelled_page(seed: int) -> tuple[str, str]:
        body, *notes = (generate_text(3 * seed + offset, 12) for offset in range(3))
        class_names = ("sidebar", "zork") if seed % 2 else ("zork", "sidebar")
        divs = "".join(
            f"<div class={name}><p>{note}</div>"
            for name, note in zip(class_names, notes)
        )
        return (
            f"<article><p>{body} {FIRST}{divs}",
            f"{body} {FIRST}\n\n{notes[class_names.index('sidebar')]}",
        )

    extractor = train_extractor(
        make_df(
            spark, map(make_labelled_page, range(40)), "html string, main_text string"
        )
    )
    assert [extractor.main_text(make_labelled_page(seed)[0]) for seed in (98, 99)] == [
        make_labelled_page(seed)[1] for seed in (98, 99)
    ]


def test_block_precision_and_recall_on_unseen_synthetic_pages(model):
    pairs = [
        (model.main_text(page), text)
        for page, text in map(composed_page, range(10_000, 10_300))
    ]
    actual, expected = (
        {block for text in texts for block in text.split("\n\n")}
        for texts in zip(*pairs)
    )
    assert len(actual & expected) > max(0.98 * len(actual), 0.95 * len(expected))


def test_derives_labels_only_from_unambiguous_markup():
    assert (
        marked_main_text(
            "<div class=a><article class=b><p>one<aside>two</aside></article>three"
        )
        == "one"
    )
    assert marked_main_text("<article><p>one<div class=c>two</div></article>") is None


def test_excludes_blocks_when_content_and_boilerplate_scores_tie():
    zero_weight_crf = ChainCrf(np.zeros(FEATURE_SLOTS), np.zeros((JOINT_KINDS, 2, 2)))
    assert Extractor(Lexicon(), zero_weight_crf).main_text(LAYOUTS["landmarks"]) == ""


def test_handles_edge_case_long_deeply_nested_and_duplicate_pages(spark, model):
    pages = dict.fromkeys(
        [None, "", "<html><script>x", f"<nav>{LINKS}</nav><footer>{OTHER}</footer>"], ""
    )
    pages |= {
        "<article><h1>😀</h1><p>😀</article>": "😀\n\n😀",
        "<div><b>" * 5000 + FIRST: FIRST,
        FIRST: FIRST,
    }
    pages["<article>" + f"<p>{SECOND}" * 5000] = "\n\n".join([SECOND] * 5000)
    rows = collect_and_check_collisions(
        extract_text(
            with_colliding_columns(
                make_df(spark, zip([*pages] * 2), "html string"), "text"
            ),
            model,
        )
    )
    assert len(rows) == 2 * len(pages)
    assert [(row.text, row.n_chars) for row in rows] == [
        (pages[row.html], len(pages[row.html])) for row in rows
    ]


def test_training_raises_when_pages_have_no_text(spark):
    with pytest.raises(ValueError, match="no text"):
        train_extractor(
            make_df(
                spark,
                [("", ""), (None, "a"), ("a", None)],
                "html string, main_text string",
            )
        )


def test_extracts_article_element_text_from_realistic_pages(spark, medium_dir):
    def extract_article(page: str) -> str:
        parts = re.split("<p>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    expected = [
        (page["page_id"], page["url"], extract_article(page["html"]))
        for page in read_table_rows(medium_dir, "pages")
    ]
    assert_rows(
        queries.page_texts(spark, medium_dir),
        [(*row, len(row[-1])) for row in expected],
    )
