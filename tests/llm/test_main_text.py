"""Main text extraction tests. All pages are synthetic, and some are deliberately malformed."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martworks.llm.main_text import (
    dense_cluster_mask,
    extract_main_text,
    main_text,
    gaussian_smooth,
)
from martworks.operators.combine import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_prose

PARAGRAPHS = [
    generate_prose(1, 60),
    "Short.",
    generate_prose(2, 400),
    generate_prose(3, 30),
    "End.",
]
BODY = "<h1>Headline</h1>" + "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
MENU = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(6)) + "</ul>"
)
COMMENT_BODY = f"<p>{generate_prose(4, 300)}</p><p>{generate_prose(5, 300)}</p>"
COMMENT_THREAD = "".join(
    f"<div id=c{n}><div>Reader {n}, Monday</div>{COMMENT_BODY}</div>" for n in range(3)
)
COPYRIGHT_NOTICE = "<div><span>Copyright</span> <b>2025</b></div>"

LAYOUTS = {
    "semantic": f"""<header>Site</header><nav>{MENU}</nav><main><article>{BODY}</article>
        <section>{COMMENT_BODY}</section></main><aside>{COMMENT_BODY}</aside><footer>Imprint""",
    "named boxes": f"""<div id=topNav>{MENU}</div><div class="cookie-notice">{COMMENT_BODY}</div>
        <div class=story>{BODY}</div><div id=comments><article>{COMMENT_BODY}</article></div>""",
    "unnamed boxes": f"""<div>{MENU}</div><div>{BODY}</div>
        <div><h3>About</h3><p>{generate_prose(6, 40)}</p>{MENU}</div>{COPYRIGHT_NOTICE}""",
    "long unnamed sidebar": f"<div>{generate_prose(7, 400)}</div><div>{BODY}</div><div>{COMMENT_BODY * 3}</div>",
    "unnamed comments": f"<div><h1>Site</h1>{MENU}</div><div>{BODY}<div>{COMMENT_THREAD}</div></div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>{COPYRIGHT_NOTICE}</table>",
    "no box": f"{COPYRIGHT_NOTICE}{MENU}{BODY}{MENU}{COPYRIGHT_NOTICE}",
    "wrapped": f"<form><div class=has-sidebar><div>{BODY}</div><aside>Tip</aside></div></form>",
    "furniture inside": f"""<article><div class=ad>Buy</div>{BODY}<form><label>Mail</label></form>
        {MENU}<p hidden>No</p><script>a = "</p>No"</script><span class=share>Share</span>""",
    "split by an advert": f"""<div class=text>{BODY.removesuffix("<p>End.</p>")}</div>
        <div class=ad>Buy</div><div class=text><p>End.</p></div>{MENU}""",
    "deep": "<div><b>" * 5000 + BODY,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><head><title>Title</title><style>p{{}}</style><body>{LAYOUTS[layout]}"
    assert main_text(page).split("\n") == ["Headline", *PARAGRAPHS]


@pytest.mark.parametrize(
    "page",
    [
        "<article class='post tag-social category-ads'>{}</article><div class=sidebar>Tip</div>",
        "<div class='content has-sidebar no-comments'>{}</div><footer>Imprint</footer>",
        f"<form><div class=menu>{MENU}</div><div>{{}}</div><footer>Imprint</footer></form>",
        f"<nav>{MENU}<article>{{}}</article>",
    ],
    ids=["topics", "neighbours", "form around all", "unclosed menu"],
)
def test_article_without_h1_is_not_classified_as_boilerplate(page):
    text = main_text(page.format(BODY.replace("h1>", "h2>")))
    assert text.split("\n") == ["Headline", *PARAGRAPHS]


@pytest.mark.parametrize(
    "unfinished", ["<a b='", "<a b='>' ", "<!--", "</a ", "<?x ", "<![x "]
)
@pytest.mark.parametrize("repeats", [1, 50_000])
def test_unterminated_markup_is_dropped_without_rescanning(unfinished, repeats):
    assert main_text("<p>The story." + unfinished * repeats) == "The story."


@pytest.mark.parametrize(
    "comment", ["<!-->", "<!--->", "<!-- <p>no --!>", "<!-- no -- >"]
)
def test_parsing_resumes_after_malformed_comment_terminator(comment):
    assert main_text(f"<p>1 {comment}< 2, said AT&T") == "1 < 2, said AT&T"


def test_keeps_all_articles_on_large_multi_article_page():
    page = "<div><h1>Headline</h1><p>The story.</p></div>" * 15_000
    assert main_text(page).split("\n") == ["Headline", "The story."] * 15_000


def test_handles_html_entities_whitespace_and_inline_markup():
    page = """<article><p> a&amp;b &lt;p&gt;\n\t<i>un</i><!-- no -->broken &#x1F600;&eacute;<br>next
        <p><b>see <a href=/x>a very long linked title</a><li>item<![odd]></article>"""
    expected = [
        "a&b <p> unbroken \U0001f600é",
        "next",
        "see a very long linked title",
        "item",
    ]
    assert main_text(page).split("\n") == expected


def test_smoothing_assigns_short_line_between_long_lines_to_dense_cluster():
    ratios = np.array([0.0, 1, 0, 0, 12, 12, 1, 12, 12, 0, 0, 1])
    assert not dense_cluster_mask(ratios)[6]
    assert np.flatnonzero(
        dense_cluster_mask(gaussian_smooth(ratios, 1.0) * (ratios > 0))
    ).tolist() == [*range(4, 9)]
    assert gaussian_smooth(np.full(2, 3.0), 2.0) == pytest.approx([3, 3])


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <article> <nav> <a\thref> </a> <li> <td> <br/> <script> <!-- "
            "--> <![ <? </ < & &#xD800; <p\thidden> <h1> <main> <div\tclass=ad> word word".split()
            + ["&#" + "9" * 5000]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_lines_of_valid_utf8(fragments):
    text = main_text("".join(fragments))
    assert text.encode().decode() == text
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_extract_main_text_handles_edge_case_pages(spark):
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{MENU}": "",
        "plain \U0001f600": "plain \U0001f600",
    }
    expected_by_html["<p>line" * 50_000] = "\n".join(["line"] * 50_000)
    pages_df = create_literal_df(spark, zip(expected_by_html), "html string")
    assert_same_rows(
        extract_main_text(pages_df),
        [(*page, len(page[1])) for page in expected_by_html.items()],
    )
