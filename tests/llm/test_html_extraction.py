import html
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import bag, with_conflicting_columns
from tillhouse.llm.html_blocks import page_blocks
from tillhouse.llm.html_extraction import (
    extract_texts,
    page_texts,
    train_labeller,
    build_training_pages,
)
from tillhouse.llm.lstm import BiLstm
from tillhouse.operators.frames import create_local_df

PAGES_SCHEMA = "page_id long, url string, html string"
MALFORMED_HTML_FRAGMENTS = [
    *"< > </ <! <![ ]]> <!-- --> <? <p <a <li <svg script = ' / &# &#x ; x é".split(),
    " ",
]

# A synthetic article and boilerplate, in layouts that do not appear in the sample data.
ARTICLE_LINES = [
    "Bridge opens",
    "The new bridge opened on Monday after four years of work, the council said.",
    "Yes.",
    "Tolls",
]
ARTICLE_LINES += [
    "Cars pay two coins, and cyclists and walkers cross for nothing at any time of the day."
]
ARTICLE_TEMPLATE = "<h1>{}</h1><p>{}</p>{{}}<p>{}<h2>{}</h2><p>{}</p>".format(
    *ARTICLE_LINES
)
COMMENT_TEXT = "I crossed it yesterday with my whole family and must say that the old ferry was a great deal nicer."
MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
)
LAYOUTS = [
    f"<header><h1>The Daily</h1>{MENU_HTML}</header><main class=has-sidebar>"
    f"<article>{ARTICLE_TEMPLATE.format(f'<aside><p>{COMMENT_TEXT}</aside>')}</article>"
    f"<section id=comments><h3>Comments</h3><article><p>{COMMENT_TEXT}</article></section></main><footer>{COMMENT_TEXT}</footer>",
    f"<div class=cookieBanner><p>{COMMENT_TEXT}</p><button>OK</button></div><div id=menu>{MENU_HTML}</div><div class='post-body'>"
    f"{ARTICLE_TEMPLATE.format('<div class=ad-slot>Cheap tyres here</div>')}</div><div class=sidebar><p>{COMMENT_TEXT}</div>"
    f"<div class=comment><b>Sam</b><p>{COMMENT_TEXT}</div><form><label>Email</label><input></form>",
    f"<div>{MENU_HTML}</div><div>{ARTICLE_TEMPLATE.format('')}</div><div><a href=/p>Privacy</a> | <a href=/t>Terms</a></div>",
]


def article_of(page: str) -> str:
    fragments = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(
            None, (" ".join(html.unescape(fragment).split()) for fragment in fragments)
        )
    )


@pytest.fixture(scope="module")
def sample_pages(sample_dir) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    ]


@pytest.fixture(scope="module")
def labeller(sample_pages) -> BiLstm:
    return train_labeller(
        build_training_pages([page for *_, page in sample_pages[:100]])
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d&nbsp;&amp;&#233;<p>e<br>f", ["a bc d &é", "e", "f"]),
        (
            "<title>t</title><script>'</p>'</script>a<!-- c --><style>p{}</style>b<svg><text>x</text></svg>",
            ["ab"],
        ),
        ("<div><select><option>x</div>shown</i></p></table>too", ["shown", "too"]),
        (
            "<![odd x]><![CDATA[y]]>a &#" + "9" * 5000 + "; 1 < 2 <a href='",
            ["a \ufffd 1 < 2"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(5),
)
def test_parses_page_into_text_blocks(page, blocks):
    assert [block.text for block in page_blocks(page)] == blocks


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
def test_parser_handles_malformed_html(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in page_blocks("".join(fragments))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(
        *(3 * weights.astype(float) for weights in BiLstm.untrained(5, 4, 3, rng))
    )
    features = rng.normal(size=(9, 5))
    offsets = np.array([0, 2, 2, 8, 9])
    labels = rng.integers(2, size=9)

    def compute_loss() -> float:
        return np.logaddexp(
            0, (1 - 2 * labels) * model.log_odds(model.embed(features), offsets)
        ).mean()

    for weights, gradients in zip(
        model, model.slopes(features, offsets, labels), strict=True
    ):
        for index in np.ndindex(weights.shape):
            baseline_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )


def test_predictions_use_full_page_context_without_cross_page_leakage():
    rng = np.random.default_rng(1)
    model = BiLstm.untrained(4, 4, 3, rng)
    embeddings = rng.random((9, 4))
    offsets = np.array([0, 2, 7, 9])
    baseline_logits = model.log_odds(embeddings, offsets)
    embeddings[4] += 1
    assert np.flatnonzero(
        model.log_odds(embeddings, offsets) != baseline_logits
    ).tolist() == [2, 3, 4, 5, 6]


def test_extracts_articles_from_held_out_pages(labeller, sample_pages):
    pages = [page for *_, page in sample_pages[100:]]
    assert extract_texts(labeller, pa.array(pages)).to_pylist() == list(
        map(article_of, pages)
    )


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_extracts_articles_from_unseen_layouts(labeller, layout):
    assert extract_texts(labeller, pa.array([LAYOUTS[layout]])).to_pylist() == [
        "\n".join(ARTICLE_LINES)
    ]


def test_page_texts_handles_edge_cases(spark, corpus, sample_pages):
    long_page = (
        f"<nav>{MENU_HTML}</nav><article>{f'<p>{COMMENT_TEXT} 😀' * 10_000}</article>"
    )
    article_rows = [*sample_pages, sample_pages[0], (None, None, long_page)]
    no_article_rows = [
        (-1, "a", None),
        (-2, "b", ""),
        (-3, "c", f"<nav>{MENU_HTML}</nav><script>x</script>"),
    ]
    expected = [
        (page_id, url, article_of(page), len(article_of(page)))
        for page_id, url, page in article_rows
    ]
    extracted_df = page_texts(
        spark,
        corpus(
            pages=with_conflicting_columns(
                create_local_df(spark, article_rows + no_article_rows, PAGES_SCHEMA)
            )
        ),
    )
    assert bag(extracted_df) == bag(
        expected + [(page_id, url, "", 0) for page_id, url, _ in no_article_rows]
    )


def test_page_texts_handles_empty_table(spark, corpus):
    assert (
        page_texts(
            spark, corpus(pages=create_local_df(spark, [], PAGES_SCHEMA))
        ).collect()
        == []
    )
