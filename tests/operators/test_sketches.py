import random
from collections import Counter

from pyspark.sql.functions import hll_sketch_estimate

from tallymill.operators import sketches
from tallymill.sources.tables import create_local_table


def test_frequent_items_error_bounds_hold_when_sketch_overflows(spark):
    counts = Counter({f"common{i}": 100 * i for i in range(1, 21)})
    counts.update(f"rare{i}" for i in range(39_000))
    items = [*counts.elements(), None]
    random.Random(8).shuffle(items)
    rows = sketches.approx_frequent_items(
        create_local_table(spark, zip(items), "w string"), "w", 0.02
    ).collect()

    total = counts.total()
    reported = {row.w for row in rows}
    assert {w for w, n in counts.items() if n >= 0.02 * total} <= reported
    assert all(counts[w] >= 0.01 * total for w in reported)
    assert all(abs(n - counts[w]) <= 0.005 * total and t == total for w, n, t in rows)


def test_frequent_items_returns_no_rows_for_empty_input(spark):
    assert (
        sketches.approx_frequent_items(
            spark.range(5).filter("id * id < 0"), "id", 0.1
        ).collect()
        == []
    )


def test_distinct_sketch_counts_empty_string_but_not_null(spark):
    df = create_local_table(spark, zip(["", "a", "a", None]), "w string")
    assert df.agg(hll_sketch_estimate(sketches.distinct_sketch(df.w))).first()[0] == 2
