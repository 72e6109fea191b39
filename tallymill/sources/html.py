"""Column expressions that extract tables from saved HTML pages.

Native Spark expressions first strip the markup that cannot affect a table. An Arrow UDF then
handles what they cannot: matching nested tags and expanding cells that span rows. Malformed
markup yields fewer rows and never raises an error.
"""

import re
from collections.abc import Callable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, regexp_replace, replace
from pyspark.sql.pandas.types import from_arrow_type

# Regex fragments, limited to syntax that is valid in both Java and Python.
_NAME_END = r"(?![^\s/>])"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+"""
_ROW_TAGS = "tr|thead|tbody|tfoot"

# Markup with no visible text or child tags: comments, scripts, styles and declarations.
_NON_CONTENT_PATTERNS = (
    r"!--.*?(?:-->|\z)",
    rf"script{_NAME_END}.*?(?:</script\s*>|\z)",
    rf"style{_NAME_END}.*?(?:</style\s*>|\z)",
    r"[!?][^>]*+>?",
)

# Elements that cannot contain a table: void elements and paragraphs.
_LEAF_TAGS = frozenset(
    "area base br col embed hr img input link meta p source track wbr".split()
)


def _build_element_pattern(tag_names: str) -> str:
    """Build a regex capturing an element's name, attributes and content up to the next such tag."""
    return f"<({tag_names})(?:>|{_NAME_END}({_ATTRIBUTES})>?)([^<]*+(?=<td>)|{_build_content_pattern(tag_names)})"


def _build_content_pattern(tag_names: str) -> str:
    return f"[^<]*+(?:<(?!/?(?:{tag_names}){_NAME_END})[^<]*+)*+"


_FLAGS = re.ASCII | re.IGNORECASE
_TAG = re.compile(rf"<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?", _FLAGS)
_TABLE_TAG = re.compile(f"<(/?)table{_NAME_END}({_ATTRIBUTES})>?", _FLAGS)
_ROW = re.compile(f"<t[rdh]{_NAME_END}{_build_content_pattern(_ROW_TAGS)}", _FLAGS)
_CELL = re.compile(_build_element_pattern("t[dh]"), _FLAGS)
_PARAGRAPH = re.compile(_build_element_pattern("p"), _FLAGS)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_SPAN = re.compile(r"\s*0*([1-9][0-9]{0,8})")


def extract_table_rows(page: Column, table_class: str, width: int) -> Column:
    """Extract the data rows of the first table with a CSS class, as arrays of ``width`` strings.

    A data row has at least one ``td``. A cell's value is repeated in every position it spans.
    Values are trimmed, and empty or missing cells are null.
    """
    markup = _strip_tags_except(page, f"td|th|{_ROW_TAGS}|table")
    result_type = pa.list_(pa.list_(pa.string()))
    return _apply_page_udf(
        markup, lambda html: _parse_table_rows(html, table_class, width), result_type
    )


def extract_lists_by_heading(page: Column, container_class: str) -> Column:
    """Extract ``heading`` and ``paragraphs`` pairs from tables directly inside a matching ``div``.

    A row's first ``th`` is a heading, and its ``p`` elements form one list. The n-th heading is
    paired with the n-th list, even across rows. A duplicate heading keeps its last list.
    """
    markup = _strip_tags_except(page, r"[a-z][^\s/>]*+")
    pair_type = pa.struct(
        [("heading", pa.string()), ("paragraphs", pa.list_(pa.string()))]
    )
    return _apply_page_udf(
        markup,
        lambda html: _parse_lists_by_heading(html, container_class),
        pa.list_(pair_type),
    )


def _strip_tags_except(page: Column, tag_names: str) -> Column:
    """Strip all tags except ``tag_names`` and decode ``&nbsp;``, the most common entity."""
    # Also match retained tags with a "<" in an attribute, so it is not parsed as a new tag.
    keep_pattern = rf"(?=[a-z][^<>]*+<)(?<=(<))({_ATTRIBUTES})"
    drop_pattern = f"/?+(?!(?:{tag_names}){_NAME_END})[a-z]{_ATTRIBUTES}>?"
    # Most tags are cells and rows without attributes. A cell implicitly ends where the next one
    # begins, so many closing tags can be dropped up front, and the regex skips the rest early.
    compacted = replace(page, lit("</td><td>"), lit("<td>"))
    markup_pattern = f"<(?!/?t[dr]>)(?is:{'|'.join([*_NON_CONTENT_PATTERNS, drop_pattern, keep_pattern])})"
    stripped = regexp_replace(compacted, markup_pattern, "$1$2")
    return replace(stripped, lit("&nbsp;"), lit("\N{NO-BREAK SPACE}"))


def _apply_page_udf(
    page: Column, extract: Callable[[str], list], result_type: pa.DataType
) -> Column:
    @arrow_udf(from_arrow_type(result_type))
    def read_pages(pages: pa.Array) -> pa.Array:
        return pa.array((extract(html.as_py() or "") for html in pages), result_type)

    return read_pages(page)


def _parse_table_rows(
    html: str, table_class: str, width: int
) -> list[list[str | None]]:
    for tag in _TABLE_TAG.finditer(html):
        closing_slash, attributes = tag.groups()
        if not closing_slash and _has_class(attributes, table_class):
            table, _ = _read_table(html, tag.end())
            return list(_expand_cell_spans(table, width))
    return []


def _expand_cell_spans(table: str, width: int) -> Iterator[list[str | None]]:
    """Yield each data row's cell values, with ``colspan`` and ``rowspan`` expanded."""
    cell_texts: list[str | None] = [None] * width
    rowspan_ends = [0] * width
    for row_index, row in enumerate(_ROW.findall(table)):
        col_index, has_data = 0, False
        for name, attributes, content in _CELL.findall(row):
            has_data = has_data or name.lower() == "td"
            while col_index < width and rowspan_ends[col_index] > row_index:
                col_index += 1
            colspan, rowspan = _parse_spans(attributes) if attributes else (1, 1)
            text = _text(content).strip() or None
            while colspan and col_index < width:
                cell_texts[col_index], rowspan_ends[col_index] = (
                    text,
                    row_index + rowspan,
                )
                col_index, colspan = col_index + 1, colspan - 1
        if has_data:
            yield [
                text if end > row_index else None
                for text, end in zip(cell_texts, rowspan_ends)
            ]


def _parse_lists_by_heading(
    html: str, container_class: str
) -> list[tuple[str, list[str]]]:
    headings, paragraph_lists = [], []
    for table in _iter_container_tables(html, container_class):
        for cells in map(_CELL.findall, _ROW.findall(table)):
            if header_cells := [
                content for name, _, content in cells if name.lower() == "th"
            ]:
                headings.append(re.sub("[\r\n\xa0]", "", _text(header_cells[0])))
            if paragraphs := [
                p for *_, content in cells for *_, p in _PARAGRAPH.findall(content)
            ]:
                paragraph_lists.append([_text(paragraph) for paragraph in paragraphs])
    return list(dict(zip(headings, paragraph_lists)).items())


def _iter_container_tables(html: str, container_class: str) -> Iterator[str]:
    tag_stack, container_flags, position = [], [], 0
    while tag := _TAG.search(html, position):
        closing_slash = tag[1]
        name = tag[2].lower()
        attributes = tag[3]
        position = tag.end()
        if closing_slash:
            if name in tag_stack:
                n_closed = tag_stack[::-1].index(name) + 1
                del tag_stack[-n_closed:], container_flags[-n_closed:]
        elif name == "table" and container_flags and container_flags[-1]:
            table, position = _read_table(html, position)
            yield table
        elif name not in _LEAF_TAGS:
            tag_stack.append(name)
            container_flags.append(
                name == "div" and _has_class(attributes, container_class)
            )


def _read_table(html: str, start: int) -> tuple[str, int]:
    """Return the content and end offset of the table whose opening tag ends at ``start``.

    Nested tables are flattened into the text of the enclosing cell.
    """
    parts, depth = [], 0
    while depth >= 0 and start < len(html):
        tag = _TABLE_TAG.search(html, start)
        part = html[start : tag.start() if tag else None]
        parts.append(_TAG.sub(_strip_non_paragraph_tag, part) if depth else part)
        depth += -1 if tag and tag[1] else 1
        start = tag.end() if tag else len(html)
    return "".join(parts), start


def _strip_non_paragraph_tag(tag: re.Match) -> str:
    return tag[0] if tag[2].lower() == "p" else ""


def _text(markup: str) -> str:
    text = _TAG.sub("", markup) if "<" in markup else markup
    try:
        return unescape(text) if "&" in text else text
    except ValueError:
        # A numeric character reference exceeds Python's digit limit for int conversion.
        return text


def _get_attribute(attributes: str, attribute_name: str) -> str:
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        if name.lower() == attribute_name:
            return _text("".join(value_groups))
    return ""


def _has_class(attributes: str, class_name: str) -> bool:
    return class_name in _get_attribute(attributes, "class").split()


def _parse_spans(attributes: str) -> tuple[int, ...]:
    """Return a cell's ``colspan`` and ``rowspan``, each defaulting to 1."""
    span_matches = (
        _SPAN.match(_get_attribute(attributes, name)) for name in ("colspan", "rowspan")
    )
    return tuple(int(match[1]) if match else 1 for match in span_matches)
