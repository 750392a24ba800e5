"""Main text on page layouts as they occur on the web; all pages are made up for the tests."""

from __future__ import annotations

import pytest

from orderlens.llm.article import extract_articles, learn_weights, main_text

words = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
MENU = "<nav><ul>" + "<li><a>Menu</a></li>" * 6 + "</ul></nav>"
LABELLED = f'<body>{MENU}<div class="teaser-box-7">{words("tease", 9)}</div><div class="frame"><article><p class="x">{words("text", 300)}</p></article></div><footer>us</footer></body>'
WEIGHTS = learn_weights([LABELLED] * 50)
TEXT = words("text", 40)


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<div class="content has-sidebar">{m}<{t}><h1>Head</h1><p>{x}</p></{t}></div>', f"Head {TEXT}"),
        ('<div class="widget">{m}<{t}><h1>Head</h1><p>{x}</p></{t}></div>', f"Head {TEXT}"),
        ('{m}<{t}><p>{x}</p><p class="market-share">Half of it</p><section class="related-work"><p>Others</p></section></{t}>', f"{TEXT} Half of it Others"),
        ('<{t}><p>{x}</p></{t}><div class="comment-list"><article><p>I disagree</p></article></div><div class="site-footer">us</div>', TEXT),
        ('<{t}><p>{x}</p><div id="comments"><article class="comment">No</article><article>Yes</article></div><p>End</p></{t}>', f"{TEXT} End"),
        ('<div class="teaser-box-7"><p>{x}</p></div><{t}><p>{x}</p></{t}>', TEXT),
    ],
)
def test_names_of_elements_neither_hide_nor_add_text(page, text, tag):
    assert main_text(f"<body>{page.format(m=MENU, t=tag, x=TEXT)}</body>", WEIGHTS) == text


def test_plain_blocks_beside_labelled_content_stay_out():
    beside = ["<div>Copyright by us</div>", "<div><p>Log in to write a comment</p></div>", f"<div><p>{words('said', 30)}</p></div>"]
    assert main_text(f"<body>{beside[1]}<article><p>{TEXT}</p></article>{''.join(beside)}</body>", WEIGHTS) == TEXT
    assert main_text(f"<body><main><p>{TEXT}</p></main>{beside[0]}</body>", WEIGHTS) == TEXT


def test_articles_of_a_table(spark):
    schema = "_html string, html string, text long, page_id long"
    rows = [("own", LABELLED, 1, 1), ("own", None, 1, 2), (None, "", 1, 3), ("own", f"<article>{words('long', 200_000)}</article>", 1, 4), ("own", LABELLED, 1, 1)]
    got = extract_articles(spark.createDataFrame(rows, schema))
    assert got.columns == ["_html", "page_id", "text", "n_chars"]
    found = sorted(map(tuple, got.collect()), key=lambda r: r[1])
    want = [words("text", 300)] * 2 + ["", "", words("long", 200_000)]
    assert found == [(rows[i][0], rows[i][3], text, len(text)) for i, text in zip((0, 0, 1, 2, 3), want, strict=True)]
    assert extract_articles(spark.createDataFrame([], schema)).count() == 0
