"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm import jobs
from logloom.llm.html_extraction import (
    ContentWeights,
    find_max_subarray,
    extract_main_text,
    fit_content_weights,
    label_by_markup,
    main_text,
)
from logloom.llm.inputs import read_corpus_table
from tests.llm.corpora import (
    collect_by_id,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
FIRST, SECOND, CHATTER = (
    " ".join(generate_text(seed, 60).split()) for seed in range(3)
)
LINKS_HTML = "<ul>" + "<li><a href=/x>Some other page</a>" * 8 + "</ul>"
ARTICLE_HTML = f"<h1>The title</h1><p>{FIRST}<div class='ad-slot'>Buy now</div><p>{SECOND}</p><p>End.</p>"

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article><p>{CHATTER * 3}</article></section></main>"
    f"<aside>{CHATTER}</aside><form>Sign up <input></form><footer>{CHATTER}</footer>",
    "class names": f"<div class='page has-sidebar'><div id=cookieNotice>{CHATTER}</div>"
    f"<div class=post>{ARTICLE_HTML}</div><div class=sidebar><p>{CHATTER}</p></div></div>",
    "bare": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}<div>All rights kept</div></div>",
    "nameless comments": f"<div class=a1>{CHATTER}</div><div class=b2>{ARTICLE_HTML}</div>"
    f"<div class=c3><div><p>{CHATTER}</div><div><p>{CHATTER}</div></div>",
    "main": f"<p>Welcome</p><main>{LINKS_HTML}{ARTICLE_HTML}{LINKS_HTML}</main>",
    "article in main": f"<main><p>You are here<article>{ARTICLE_HTML}</article><p>Read on</main>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>{LINKS_HTML}</table>",
    "undeclared neighbours": f"<div><p>We use cookies here.</div><article>{ARTICLE_HTML}</article><p>More",
}


@pytest.fixture(scope="module")
def learned(spark, sample_data) -> ContentWeights:
    return fit_content_weights(
        label_by_markup(read_corpus_table(spark, sample_data, "pages"))
    )


@settings(database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([2, -9, 2]) == slice(0, 1)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(learned, layout):
    for weights in (learned, ContentWeights()):
        assert (
            main_text(LAYOUTS[layout], weights) == f"The title\n{FIRST}\n{SECOND}\nEnd."
        )


def test_decodes_entities_and_normalizes_text(learned):
    page = (
        "<title>No</title><article><p> Fish &amp;\n\t<b>ch</b>ips&#33; <a href='a>b'>&lt;p&gt;</a>"
        "<script>x='</p>no'</script><!-- no --><span hidden>no</span><br>Next&nbsp; line"
    )
    assert main_text(page, learned) == "Fish & chips! <p>\nNext line"


def test_words_score_positive_and_tags_negative(learned):
    for zone, kind, name in learned.evidence:
        assert (learned.score(zone, kind, name or "") > 0) == kind.startswith("#")


def test_learns_site_specific_markup_from_manual_labels(spark):
    def make_labelled_page(seed: int) -> tuple[str, str]:
        article, ad_text = (
            " ".join(generate_text(seed + i, 30 + 20 * i).split()) for i in (0, 1)
        )
        return (
            f"<div class=lead>{article}</div><div class=pitch>{ad_text}</div>",
            article,
        )

    training_rows = [*map(make_labelled_page, range(20)), ("<p>unlabelled", None)]
    weights = fit_content_weights(
        spark.createDataFrame(training_rows, "html string, main_text string")
    )
    unseen_page, expected = make_labelled_page(99)
    assert (
        main_text(unseen_page, weights)
        == expected
        != main_text(unseen_page, ContentWeights())
    )


HTML_FRAGMENTS = "< > </ <! <![ CDATA[ ]]> <!-- <? p a li script &# & = ' x".split()


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_never_raises(fragments):
    assert isinstance(main_text("".join(fragments), ContentWeights()), str)


def test_edge_case_rows(spark, learned):
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "no markup": "no markup",
        f"<p>a &#{'9' * 5000};": "a �",
        "<div>" * 20_000 + "deep": "deep",
        "<article>" + f"<p>{FIRST}" * 5000: "\n".join([FIRST] * 5000),
    }
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(None, None, page) for page in cases] * 2, PAGES_SCHEMA)
    )
    actual = extract_main_text(
        pages_df.withColumn("TEXT", pages_df.url), learned
    ).collect()
    assert [row.text for row in actual] == [*cases.values()] * 2


def test_empty_table(spark):
    pages_df = spark.createDataFrame([], PAGES_SCHEMA)
    assert (
        extract_main_text(
            pages_df, fit_content_weights(label_by_markup(pages_df))
        ).collect()
        == []
    )


def test_job_extracts_each_sample_article(spark, sample_data):
    expected = {}
    for page in read_sample_rows(sample_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert collect_by_id(jobs.page_texts(spark, sample_data)) == expected
