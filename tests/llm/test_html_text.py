"""Pages are laid out as a browser shows them, and no visible word is lost."""

from __future__ import annotations

import re
from html import unescape

import pytest

from tarifflow.llm.html_text import extract_text, page_texts, visible_text

CASES = {
    "<p>One<p>two <b>bold</b>\n line<br>next": "One\n\ntwo bold line\nnext",
    "<div>a</div><div>b</div>c": "a\nb\nc",
    "<ul><li>x<li>y<ul><li>z</ul><li>w</ul>": "- x\n- y\n  - z\n- w",
    "<ol><li>x</li><li><p>y</p><p>z</p></li></ol>after": "1. x\n2. y\n   z\n\nafter",
    "<table><tr><th>Name<th>No<tr><td>long name<td>7<tr><td colspan=2>both<td>c</table>":
        "Name       No\nlong name  7\nboth           c",
    "<table><thead><tr><td>a</thead><tbody><td>b<td>c</table>": "a\nb  c",
    "<head><title>t</title><style>p{}</style><body>x<script>var a='</p>'</script>y<p hidden>no</p>": "xy",
    "<p style='display: none'>no</p><template>no</template>yes<!-- no -->": "yes",
    "<pre>a\n  b</pre>": "a\n  b", "a &amp; b &lt;i&gt;": "a & b <i>", "": "", "<p>": "", "</p></b>x</div>": "x",
    "<body><noscript><p>Turn on scripts</noscript>after": "after", "<p>a<noscript><p>no</div></noscript>b": "ab",
    "<div><template><div><p>no</template>a</div>b": "a\nb", "<object><div>no</object>a<iframe><p>no</iframe>b": "ab",
    "<video><p>no</video>a": "a", "<div><video></div>a": "a",
    "x <math><mi>a</mi><mo>+</mo><mi>b</mi><annotation>no</annotation></math> y": "x a+b y",
    "a<svg><title>no</title><desc>no</desc>no<g><text>One <tspan>two</tspan></text><text>three</text></g></svg>b": "a One two three b",
    "<svg><foreignObject><div>in</div></foreignObject><path></svg>a": "in\na", "<svg><path><p>a</p>b": "a\n\nb",
    "<b><p>a</b>b</p>c": "ab\n\nc", "<title>no</title>body without tags": "body without tags",
}


@pytest.mark.parametrize("html", CASES)
def test_layout(html):
    assert visible_text(html) == CASES[html]


def test_very_deep_and_odd_pages(spark):
    pages = ["<div>" * 5000 + "deep" + "</div>" * 5000, None, "<b>" * 3000 + "x", "<td>a<td>b", "word " * 200_000]
    rows = spark.createDataFrame([(i, h, "u") for i, h in enumerate(pages)], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extract_text(rows.union(rows.where("page_id = 0"))).collect()}
    assert got == {0: "deep", 1: "", 2: "x", 3: "a\nb", 4: ("word " * 200_000).strip()}
    assert extract_text(rows.where("page_id < 0")).count() == 0


def test_every_visible_word_is_kept(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    got = {r.page_id: r.text for r in page_texts(spark, sf001).collect()}
    assert got.keys() == pages.keys()
    for page_id, html in pages.items():
        body = re.sub(r"(?s)<head>.*?</head>|<!--.*?-->", " ", html)
        plain = unescape(re.sub(r"<[^>]*>", " ", re.sub(r"</?(b|a|i|em|span)\b[^>]*>", "", body)))
        assert [w for w in got[page_id].split() if w != "-"] == [w for w in plain.split() if w != "-"]
