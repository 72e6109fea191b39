"""A copy of the tables with awkward values written into it. The damage is made up for the tests."""

import math
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tallymill.sources.tables import SCHEMAS, get_table_path

_EDGE_CASE_VALUES = {
    pa.float64(): [
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -1.005,
        100.0,
        30.0,
        10.0,
        123456789.5,
    ],
    pa.int32(): [-1, 0, 4, 5, 10],
    pa.int64(): [-1, 0, 1, 2**31 - 1],
    pa.timestamp("us"): [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30),
        datetime(2024, 12, 31, 23, 59, 59, 999_999),
        datetime(2025, 1, 1),
        datetime(1899, 12, 31),
    ],
    pa.string(): [
        "",
        " ",
        "null",
        'a,"b"\\',
        "two\nlines\r\nthree\rfour",
        "İß ΟΔΟΣ 😀 ｚ",
        "\N{NO-BREAK SPACE}x\x1fy\N{LINE SEPARATOR}",
        "\N{ZERO WIDTH NO-BREAK SPACE}first\tword",
        "Lunmere",
        "Veldoria ",
    ],
}

# Key and classification columns, which must not be corrupted.
_PROTECTED_COLUMNS = {
    "taxi_trips": "file_month",
    "tweets": "tweet_id",
    "app_reviews": "review_id app_id score reviewed_at",
    "topic_tweets": "tweet_id",
    "prose_reviews": "review_id reviewed_at",
    "stop_words": "word list_name",
    "documents": "doc_id",
    "gdp_source_files": "file_id dataset_id file_kind saved_at",
    "gdp_current": "dataset_id row_idx country",
    "gdp_past": "dataset_id country period_key",
    "region_members": "dataset_id region_name country",
    "run_log": "line_id dataset_id log_line",
    "trade_customers": "customer_id",
    "trade_suppliers": "supplier_id",
    "trade_orders": "order_id",
    "supplier": "s_suppkey",
    "part": "p_partkey",
    "orders": "o_orderkey",
    "lineitem": "l_orderkey",
}


def write_corrupted_copy(data_dir: str, output_dir: str, fraction: float = 0.1) -> str:
    """Corrupt a fraction of unprotected values, seeding by row so duplicates stay identical."""
    for table_name in SCHEMAS:
        table = pq.read_table(get_table_path(data_dir, table_name))
        fields = [
            field
            for field in table.schema
            if field.name not in _PROTECTED_COLUMNS[table_name].split()
        ]
        rows = table.to_pylist()
        for row in rows:
            rng = random.Random(repr(row))
            for field in fields:
                if rng.random() < fraction:
                    row[field.name] = rng.choice([None, *_EDGE_CASE_VALUES[field.type]])
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            get_table_path(output_dir, table_name),
        )
    return output_dir
