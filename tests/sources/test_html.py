"""Tests for HTML extraction. All pages, including the malformed ones, are synthetic."""

import random

from tallymill.sources.html import extract_lists_by_heading, extract_table_rows
from tests.support import evaluate_column_function

TABLE_OPEN_TAG = "<table class=wanted>"

TABLE_CASES = {
    f"{TABLE_OPEN_TAG}<tr><th>h</th></tr><tr><th>a<td> b&amp;<i>c</i>&nbsp;<td></table>": [
        ["a", "b&c", None]
    ],
    "<TABLE ID=x CLASS='big wanted'><TR><TD>a<TD>b<TD>c<TD>d<TR><TD>e": [
        ["a", "b", "c"],
        ["e", None, None],
    ],
    f"<!-- {TABLE_OPEN_TAG}<td>no --><script>'{TABLE_OPEN_TAG}<td>no'</script>{TABLE_OPEN_TAG}<td>y<!-- <td> -->es": [
        ["yes", None, None]
    ],
    f"{TABLE_OPEN_TAG}<tr><td>a<td colspan=2 rowspan='2'>b<tr><td>c<tr><td>d<td>e": [
        ["a", "b", "b"],
        ["c", "b", "b"],
        ["d", "e", None],
    ],
    f"{TABLE_OPEN_TAG}<tr><td rowspan=2>a<td>b<td rowspan=3>c<tr><td>d<tr><td>e": [
        ["a", "b", "c"],
        ["a", "d", "c"],
        ["e", None, "c"],
    ],
    f"{TABLE_OPEN_TAG}<td colspan=wide>a<td colspan=999999999999>b": [["a", "b", "b"]],
    f"{TABLE_OPEN_TAG}<tr><td>a<table><tr><td>b</td></tr></table>c<td>d</table><td>e": [
        ["abc", "d", None]
    ],
    f'{TABLE_OPEN_TAG}<td title="x > y">1 < 2</td>stray<td>&lt;td&gt;': [
        ["1 < 2", "<td>", None]
    ],
    f'{TABLE_OPEN_TAG}<td title="<!--">a<td><a title="<td>">b</a><td>c<tdx>d': [
        ["a", "b", "cd"]
    ],
    f"{TABLE_OPEN_TAG}<tr><td rowspan=2>a<tr></tr><tr><td>b</tbody><td>c": [
        ["a", None, None],
        ["b", None, None],
        ["c", None, None],
    ],
    f"{TABLE_OPEN_TAG}<td>&amp;nbsp;<td>&apos;&#x2014;&eacute;": [
        ["&nbsp;", "'—é", None]
    ],
    f"<table><tr><td>layout{TABLE_OPEN_TAG}<td>inner</table><td>outer": [
        ["inner", None, None]
    ],
    f"{TABLE_OPEN_TAG}</table>{TABLE_OPEN_TAG}<td>second": [],
    "<table class=wanted-not data-class=wanted title='class=wanted'><td>a": [],
    "": [],
    None: [],
}

CONTAINER_OPEN_TAG = '<div class="page box">'

LIST_CASES = {
    f"{CONTAINER_OPEN_TAG}<h2>t</h2><br><table><tr><th>\r\nA&nbsp;<th>x<tr><td><p>1\n2<p>3</p>no<td><p>4": [
        ("A", ["1\n2", "3", "4"])
    ],
    f"{CONTAINER_OPEN_TAG}<table><tr><th>A<tr><th>B<td><p>1</table><table><tr><td><p>2<tr><td><p>unpaired": [
        ("A", ["1"]),
        ("B", ["2"]),
    ],
    f"{CONTAINER_OPEN_TAG}<table><tr><th>A<td><p>old<tr><th>A<td><p>new<tr><th>A": [
        ("A", ["new"])
    ],
    f"{CONTAINER_OPEN_TAG}<div><table><tr><th>A<td><p>deep</table></div><table><tr><th>B<td><p>1": [
        ("B", ["1"])
    ],
    f"<table><td>{CONTAINER_OPEN_TAG}<table><th>A<td><table><td><p>in</p></table><p>out": [
        ("A", ["in", "out"])
    ],
    f"{CONTAINER_OPEN_TAG}</div><table><tr><th>A<td><p>outside": [],
    None: [],
}


def test_extract_table_rows(spark):
    results = evaluate_column_function(
        spark, lambda page: extract_table_rows(page, "wanted", 3), TABLE_CASES
    )
    assert dict(zip(TABLE_CASES, results)) == TABLE_CASES


def test_extract_lists_by_heading(spark):
    results = evaluate_column_function(
        spark, lambda page: extract_lists_by_heading(page, "box"), LIST_CASES
    )
    assert dict(zip(LIST_CASES, results)) == LIST_CASES


def test_extractors_tolerate_malformed_html(spark):
    fragments = [
        TABLE_OPEN_TAG,
        CONTAINER_OPEN_TAG,
        *"< > </ <td <td> </td> <tr> </table> </div> <p> <th>".split(),
    ]
    fragments += ["'", '"', "=", "&#", "x"]
    fragments += [
        " rowspan=",
        " colspan=0",
        "<!--",
        "<script>",
        "&#99999999999;",
        "&#xD800;",
    ]
    rng = random.Random(3)
    pages = ["".join(rng.choices(fragments, k=30)) for _ in range(3000)]
    pages += [
        TABLE_OPEN_TAG + "<td>" + fragment * 50_000
        for fragment in ("<a ", "<a b='", "<!--", "<b>", "</i>")
    ]
    pages.append(f"{TABLE_OPEN_TAG}<td>&#{'9' * 5000};")
    tables = evaluate_column_function(
        spark, lambda page: extract_table_rows(page, "wanted", 3), pages
    )
    assert all(len(row) == 3 for rows in tables for row in rows)
    assert None not in evaluate_column_function(
        spark, lambda page: extract_lists_by_heading(page, "box"), pages
    )
