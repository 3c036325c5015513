"""Layout of visible text.  All pages are made up for the test."""

import time

import pytest

from relform.llm.html_text import extract_text, visible_text

CASES = {
    "<html><head><title>t</title><style>p{}</style></head><body><p>One<p>two <b>bold</b>\n text</body>": "One\n\ntwo bold text",
    "<div>a</div><div>b</div>c<br>d": "a\nb\nc\nd",
    "<ul><li>x<li>y<ul><li>z</ul></ul>after": "- x\n- y\n  - z\n\nafter",
    "<ol start=3><li>x</li><li>y</li></ol>": "3. x\n4. y",
    "<table><caption>Cap</caption><tr><th>Name<th>N<tr><td>Ann<td>1<tr><td>Barbara<td>20</table>":
        "Cap\nName     N\nAnn      1\nBarbara  20",
    "<table><tr><td>a<br>b</td><td>c</td></tr></table>": "a  c\nb",
    "<p hidden>no</p><p style='color:red; display : none'>no</p><script>var t='</p>'</script><p>yes &amp; &#233;</p>": "yes & é",
    "<pre>a\n  b</pre>": "a\n  b",
    "<a href=#>one</a> <a href=#>two</a><!-- no -->": "one two",
    "</div></p>text<td>": "text",
    "no tags": "no tags",
    "<head><title>t</title><center><p>text": "text",
    "<head>\n<title>t</title>\ntext <b>bold</b>": "text bold",
    "<head><meta><a>link</a><title>t</title>": "link",
    "<table><tbody><form><tr><td>a<td>b</tr><tr><td>cc<td>d</tr></form></table>": "a   b\ncc  d",
    "<table><tbody>loose<center><tr>text<td>a<td>b</table>": "loose text\na  b",
    "<table><tr><i>loose</i><td>a</td></tr></table>": "loose\na",
    "<table><colgroup><col><td>a<td>b</table>": "a  b",
    "<p>a <span aria-hidden=true>b</span> c": "a b c",
    "<p>so <span class=katex><span class=katex-mathml><math><semantics><mi>x</mi><annotation>\\x</annotation></semantics>"
    "</math></span><span class=katex-html aria-hidden=true>x</span></span> is": "so x is",
    "<p>so <math><semantics><mrow><mi>y</mi><mspace/><mo>=</mo><mn>2</mn></mrow><annotation>no</annotation></semantics></math> is":
        "so y=2 is",
    "<svg><title>no</title><defs/><style>no</style><path d=''/><text>one</text><text>two</text></svg><p>three": "one two\n\nthree",
    "<svg/><p>after": "after",
    "Size <select><option>no<option selected>big<option>no</select>now": "Size big now",
    "<select><option disabled>no</option><optgroup label=no><option>first</option></optgroup><option>no</select>": "first",
    "<select multiple><option>a<option>b</select>": "a b",
    "<title>only</title>": "",
}


@pytest.mark.parametrize("html", CASES)
def test_layout(html):
    assert visible_text(html) == CASES[html]


def test_deep_nesting_and_long_pages():
    assert visible_text("<div>" * 50_000 + "deep") == "deep"
    assert "deep" in visible_text("<ul><li>" * 5_000 + "deep")
    assert "deep" in visible_text("<ul>" * 5_000 + "deep")
    assert "deep" in visible_text("<table><tr><td>" * 5_000 + "deep")
    assert visible_text("<b>w </b>" * 100_000).count("w") == 100_000


def test_table_of_pages(spark):
    rows = [(1, "u", "<p>a<p>b", "x"), (1, "u", "<p>a<p>b", "x"), (2, None, None, None), (None, "v", "", "")]
    got = extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, "u", "a\n\nb", 3)] * 2 + [(2, None, "", 0), (None, "v", "", 0)], key=str)
    assert extract_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_spans_keep_columns():
    page = ("<table><tr><th>name<th>first<th>last<tr><td colspan=2>ab<td>c<tr><td rowspan=2>down<td>1<td>2"
            "<tr><td>3<td>4<tr><td>5<td>6<td>7</table>")
    assert visible_text(page).split("\n") == [
        "name  first  last", "ab           c", "down  1      2", "      3      4", "5     6      7"]


@pytest.mark.parametrize("page", [
    "<table><tr><td>" + "x" * 20_000 + "<td>a</tr>" + "<tr><td>b<td>c</tr>" * 3000 + "</table>",
    "<table><tr>" + "<td>" * 5000 + "<td>" + "a<br>" * 5000 + "</table>",
    "<table>" + "<tr><td colspan=1000 rowspan=60000>a" * 2000 + "</table>",
    "<b><i>" * 8000 + "<p>word" * 8000,
    "<table><tr><td>wide cell<td>" * 40 + "x",
])
def test_output_and_time_follow_the_page(page):
    started = time.process_time()
    assert len(visible_text(page)) < 20 * len(page)
    assert time.process_time() - started < 10
