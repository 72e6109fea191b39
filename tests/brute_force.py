"""Slow, pure-Python reference implementations of the page parsing and text cleaning rules."""

import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

NBSP = "\N{NO-BREAK SPACE}"
_EMOTICON = re.compile(r"[:;=8][-~]?[)D(\[\]pP]|\^{2,}|~_~|T_T|xD|<3|:-?[oO]")
_ZERO_WIDTH_CHARS = dict.fromkeys([0x200B, 0x200C, 0x200D, 0xFEFF])
_IMPLIED_END_TAGS = {"td": ["td", "th"], "th": ["td", "th"], "tr": ["tr"], "p": ["p"]}


def clean_text(text: str | None) -> str | None:
    if text is None:
        return None
    cleaned = re.sub(
        r"@\w+", "", re.sub(r"http\S+|www.\S+", "", _EMOTICON.sub(" ", text))
    )
    cleaned = "".join(" " if char in ".,!?;:'\"()[]{}-—…" else char for char in cleaned)
    cleaned = re.sub("&(amp|quot|gt|lt)", "", cleaned).translate(_ZERO_WIDTH_CHARS)
    return " ".join([*cleaned.split(), *_EMOTICON.findall(text)])


class _TreeBuilder(HTMLParser):
    """Parse HTML into a full element tree. Nested tables are not supported."""

    def __init__(self):
        super().__init__()
        self.path = [Element("document")]

    def handle_starttag(self, tag, attrs):
        for implied_tag in _IMPLIED_END_TAGS.get(tag, []):
            self.handle_endtag(implied_tag)
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag != "br":
            self.path.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.path):
            while self.path.pop().tag != tag:
                pass

    def handle_data(self, data):
        SubElement(self.path[-1], "text").text = data


def _find_by_class(html: str, tag: str, name: str) -> list[Element]:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return [e for e in builder.path[0].iter(tag) if name in e.get("class", "").split()]


def _text(element: Element) -> str:
    return "".join(element.itertext())


def parse_page_rows(html: str) -> list[list[str | None]]:
    grid, data_rows = {}, []
    for table in _find_by_class(html, "table", "wikitable")[:1]:
        for y, row in enumerate(table.iter("tr")):
            for cell in (child for child in row if child.tag in ("td", "th")):
                x = next(x for x in range(10_000) if (y, x) not in grid)
                for row_offset in range(int(cell.get("rowspan", 1))):
                    for col_offset in range(int(cell.get("colspan", 1))):
                        grid[y + row_offset, x + col_offset] = (
                            _text(cell).strip() or None
                        )
            if row.find("td") is not None:
                data_rows.append([grid.get((y, x)) for x in range(7)])
    return data_rows


def parse_page_members(html: str) -> list[tuple[str, int, str]]:
    tables = [
        table
        for div in _find_by_class(html, "div", "fancy")
        for table in div.findall("table")
    ]
    rows = [row for table in tables for row in table.iter("tr")]
    first_headers = (th for row in rows for th in row.findall("th")[:1])
    headings = [re.sub(f"[\r\n{NBSP}]", "", _text(th)) for th in first_headers]
    member_lists = [
        "\n".join(map(_text, row.iter("p"))) for row in rows if row.findall(".//p")
    ]
    return [
        (heading, position, name)
        for heading, lines in dict(zip(headings, member_lists)).items()
        for position, name in enumerate(
            filter(None, map(_clean_name, lines.split("\n"))), start=1
        )
    ]


def _clean_name(name: str) -> str:
    name = name.replace("\r", "")
    for separator in (NBSP * 2, r"\."):
        name = re.sub(f"(?<=[A-Za-z]){separator}(?=[A-Za-z])", " ", name)
    return name.replace(NBSP * 2, "").replace(NBSP, " ").strip()


def filter_downloads(files: list[dict], file_kind: str) -> list[dict]:
    downloaded = (f for f in files if f["http_status"] == 200 and f["body"] is not None)
    return [f for f in downloaded if f["file_kind"] == file_kind]


def newest(files: list[dict], file_kind: str) -> list[dict]:
    sorted_files = sorted(
        filter_downloads(files, file_kind), key=lambda f: (f["saved_at"], f["file_id"])
    )
    return list({f["dataset_id"]: f for f in sorted_files}.values())


def compute_loaded_rows(files: list[dict]) -> list[tuple]:
    """Return (dataset, row, file, country, GDP in billions) for valid rows on the latest pages."""
    loaded_rows = []
    for page in newest(files, "gdp_page"):
        for row_idx, (country, forecast, *_) in enumerate(
            parse_page_rows(page["body"])
        ):
            if row_idx == 0 or country is None or forecast is None:
                continue
            country, forecast = (
                re.sub(r"\[.*?\]", "", text) for text in (country, forecast)
            )
            row = page["dataset_id"], row_idx, page["file_id"], country
            digits = forecast.strip(" ").replace(",", "")
            if forecast.strip(" ") == "—":
                loaded_rows.append((*row, None))
            elif re.fullmatch("[+-]?[0-9]{1,15}", digits):
                loaded_rows.append((*row, round(int(digits) / 1000 * 100) / 100))
    return loaded_rows


def extract_region_members(files: list[dict]) -> list[tuple]:
    """Return (dataset, region, country) for every entry on the latest region pages."""
    return [
        (page["dataset_id"], region, country)
        for page in newest(files, "region_page")
        for region, _, country in parse_page_members(page["body"])
    ]


def compute_gdp_reports(files: list[dict]) -> list[tuple]:
    gdp_rows = [
        (dataset_id, *entry) for dataset_id, _, _, *entry in compute_loaded_rows(files)
    ]
    return compute_rankings(gdp_rows, extract_region_members(files))


def compute_rankings(gdp_rows: list[tuple], region_members: list[tuple]) -> list[tuple]:
    gdp_by_country = defaultdict(list)
    gdp_by_region = defaultdict(list)
    reports = defaultdict(list)
    for dataset_id, country, gdp in gdp_rows:
        gdp = gdp if gdp and math.isfinite(gdp) else 0.0
        gdp_by_country[dataset_id, country].append(gdp)
        if gdp >= 100:
            reports[dataset_id, "over_100"].append((-gdp, country))
    for dataset_id, region, country in region_members:
        gdp_by_region[dataset_id, region] += gdp_by_country[dataset_id, country]
    for (dataset_id, region), gdp_values in gdp_by_region.items():
        if top_values := [Decimal(repr(value)) for value in sorted(gdp_values)[-5:]]:
            mean = (sum(top_values) / len(top_values)).quantize(
                Decimal("0.01"), ROUND_HALF_EVEN
            )
            reports[dataset_id, "region_top5"].append((-float(mean), region))
    return [
        (*report_key, rank, name, -negated_gdp)
        for report_key, entries in reports.items()
        for rank, (negated_gdp, name) in enumerate(sorted(entries), start=1)
    ]
