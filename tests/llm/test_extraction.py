"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest

from pulseloom.llm import jobs, lstm
from pulseloom.llm.extraction import (
    LabellerSettings,
    extract_main_text,
    main_texts,
    train_labeller,
)
from pulseloom.llm.html_blocks import Page
from pulseloom.llm.page_layouts import PageComposer
from pulseloom.llm.tables import PAGES
from tests.llm.corpus import (
    assert_input_columns_preserved,
    random_text,
    count_rows_by,
    with_conflicting_columns,
)
from tests.llm.gradients import assert_matches_finite_differences
from tests.support import index_by_key, make_df, records, read_arrow_table

TITLE, FIRST, SECOND, OTHER = "A walk in the hills", *(
    f"{random_text(n, 45)}." for n in range(3)
)
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
LINKS = "<ul>" + '<li><a href="/x">Another page</a>' * 4 + "</ul>"
LAYOUTS = {
    "semantic": (
        f"<header><h1>The site</h1><nav>{LINKS}</nav></header><main><article><header><h1>{TITLE}"
        f"</h1></header>{BODY}<footer>Filed under walks</footer></article><section id=comments>"
        f"<article><p>{OTHER}</article></section></main><aside><p>{OTHER}</aside><footer>Imprint"
    ),
    "named": (
        f'<body class="has-sidebar"><div id="cookieBanner"><p>{OTHER}</div><div class="top-nav">'
        f'{LINKS}</div><div class="layout with-sidebar"><div class="entry"><h1>{TITLE}</h1><p>'
        f'{FIRST}<div class="ad-slot">Cheap boots</div><p>{SECOND}</div><div class="comment"><p>'
        f"{OTHER}</div></div><form><label>Your address</label><input><button>Send</button></form>"
    ),
    "unmarked": (
        f"<body><div>{LINKS}</div><div><div><h1>{TITLE}</h1>{BODY}</div><div><h3>More</h3>{LINKS}"
        "</div></div><div><p>&copy; 2020 Somebody. All rights reserved.</div>"
    ),
    "table in a form": (
        f"<body><form><table><tr><td>{LINKS}<td><h1>{TITLE}</h1>{BODY}</table>"
        '<div><a href="/">Imprint</a> <a href="/">Contact</a></div></form>'
    ),
    "bare": f"<h1>{TITLE}</h1>{BODY}",
}


@pytest.fixture(scope="module")
def labeller(tiny_dir):
    return train_labeller(
        read_arrow_table(tiny_dir, PAGES)["html"].to_pylist(), LabellerSettings()
    )


def extract_texts(labeller, *pages):
    return main_texts(labeller, pa.array(pages))[0].to_pylist()


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f<br> <br>g", ["a bc d", "e f", "g"]),
        ("<p>&lt;i&gt; &amp;amp; &#x1F600;&nbsp;&eacute; &am", ["<i> &amp; 😀 é &am"]),
        ('<title>t</title><SCRIPT>x="</p><p>"</Script>a<!-- <p>b --><style>p{}', ["a"]),
        ('<p title="a>b">1 < 2 <img src=x alt=it\'s> ok</span></div>', ["1 < 2 ok"]),
        (
            '<p hidden>a</p><div style="display: none"><p>b</div><svg/><button>c</button>d',
            ["d"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        ("a &#" + "9" * 5000 + "; <p", ["a \N{REPLACEMENT CHARACTER}"]),
    ],
    ids=[
        "spaces",
        "references",
        "scripts",
        "attributes",
        "hidden",
        "implied ends",
        "cut off",
    ],
)
def test_parses_html_into_text_blocks(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = lstm.init_weights(3, 2, rng)
    weights = {
        name: rng.normal(0, 0.5, weight.shape)
        for name, weight in initial_weights.items()
    }
    lengths = np.array([2, 5, 1, 3])
    inputs = rng.normal(size=(11, 3))
    labels = rng.choice([0, 1, np.nan], 11)

    def compute_loss():
        logits = lstm.predict_logits(weights, inputs, lengths)
        return np.nansum(np.logaddexp(0, logits) - labels * logits) / len(labels)

    assert_matches_finite_differences(
        weights, lstm.gradients(weights, inputs, lengths, labels), compute_loss
    )


def test_changing_a_block_affects_all_logits_on_its_page_only():
    rng = np.random.default_rng(0)
    weights = lstm.init_weights(3, 4, rng)
    inputs = rng.normal(size=(9, 3))
    lengths = np.array([2, 0, 5, 2])
    perturbed = inputs + (np.arange(9) == 4)[:, None]
    changed_mask = lstm.predict_logits(weights, inputs, lengths) != lstm.predict_logits(
        weights, perturbed, lengths
    )
    assert np.flatnonzero(changed_mask).tolist() == [2, 3, 4, 5, 6]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(labeller, layout):
    assert extract_texts(labeller, LAYOUTS[layout]) == [
        f"{TITLE}\n\n{FIRST}\n\n{SECOND}"
    ]


def test_accuracy_on_held_out_synthetic_pages(labeller):
    composer = PageComposer(random_text(5, 3000).split(), seed=99)
    pages = [composer.page() for _ in range(300)]
    texts = extract_texts(labeller, *(markup for markup, _ in pages))
    is_correct = [
        (block.text in text.split("\n\n")) == is_main
        for (markup, labels), text in zip(pages, texts, strict=True)
        for block, is_main in zip(Page(markup).blocks, labels, strict=True)
    ]
    assert np.mean(is_correct) > 0.98


def test_handles_edge_case_pages(spark, labeller):
    article = f"<article>{BODY}</article>", f"{FIRST}\n\n{SECOND}"
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        ("<a " * 50_000, ""),
        article,
    ]
    cases += [article, ("<div>" * 20_000 + article[0] + "</b>" * 20_000, article[1])]
    cases += [("<article>" + BODY * 2000, "\n\n".join([article[1]] * 2000))]
    pages = make_df(
        spark, PAGES, [{"page_id": None, "html": markup} for markup, _ in cases]
    )
    rows = records(extract_main_text(with_conflicting_columns(pages, "text"), labeller))
    expected = [{"html": markup, "text": text} for markup, text in cases]
    assert count_rows_by(rows, "html", "text") == count_rows_by(
        expected, "html", "text"
    )
    assert_input_columns_preserved(rows)


def test_main_text_job_extracts_full_articles(spark, small_dir):
    rows_by_page_id = index_by_key(jobs.main_text(spark, small_dir), "page_id")
    for page in read_arrow_table(small_dir, PAGES).to_pylist():
        article_html = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        ]
        text = "\n\n".join(filter(None, blocks))
        assert list(rows_by_page_id[page["page_id"]].values())[1:] == [
            page["url"],
            text,
            len(text),
        ]
