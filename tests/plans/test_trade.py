import pytest
from pyspark.sql.functions import col, lit, raise_error

from tallymill.operators.constraints import ConstraintError
from tallymill.operators.mutations import Delete, Insert, Update
from tallymill.plans.trade import customers, database, orders, product_tables, products
from tallymill.session import session_settings
from tallymill.sources.catalog import create_scratch_database
from tallymill.sources.tables import create_local_table
from tests.support import assert_rows_equal, get_physical_plan, make_input_table


def make_customers(spark, *cities):
    rows = (
        {"customer_id": customer_id, "city": city}
        for customer_id, city in enumerate(cities, start=1)
    )
    return make_input_table(spark, "trade_customers", rows)


@pytest.mark.parametrize("bad_ids", [[1, 1], [None]])
def test_load_is_idempotent_and_key_violation_leaves_tables_unchanged(spark, bad_ids):
    db_name = create_scratch_database(spark, "test")
    sources = {table: make_input_table(spark, table, []) for table in database.TABLES}
    customer = {"customer_id": 1, "postal_code": "007", "city": ""}
    sources["trade_customers"] = make_input_table(spark, "trade_customers", [customer])
    sources["trade_orders"] = make_input_table(
        spark, "trade_orders", [{"order_id": 1, "customer_id": 9}]
    )
    for _ in range(2):
        database.load_database(spark, db_name, sources)

    bad_orders = make_input_table(
        spark, "trade_orders", ({"order_id": id_} for id_ in bad_ids)
    )
    with pytest.raises(ConstraintError, match="trade_orders.order_id"):
        database.load_database(spark, db_name, {**sources, "trade_orders": bad_orders})
    for table, source in sources.items():
        assert_rows_equal(spark.table(f"{db_name}.{table}"), source.collect())


def test_deleted_customer_id_is_not_reused(spark, tmp_path):
    table = database.CustomerTable(spark, str(tmp_path))
    table.rows.replace(make_customers(spark, "A", "B"))
    table.apply([Delete(col("city") == "B")])
    result = table.apply([Insert(create_local_table(spark, [("C",)], "city string"))])
    assert_rows_equal(result.select("customer_id", "city"), [(1, "A"), (3, "C")])


def test_failed_batch_applies_no_changes(spark, tmp_path):
    table = database.CustomerTable(spark, str(tmp_path))
    original_rows = table.rows.replace(make_customers(spark, "A", "B")).collect()
    failing_update = Update(lit(True), {"city": raise_error("stopped")})
    with pytest.raises(Exception, match="stopped"):
        table.apply([Delete(col("city") == "B"), failing_update])
    assert_rows_equal(table.rows.read(), original_rows)


def test_city_parameter_is_safe_from_sql_injection(spark):
    # Synthetic SQL injection payload.
    payload = "x' OR '1' = '1' -- {customers} \\"
    customers_df = make_customers(spark, "A", payload, None)
    assert_rows_equal(
        customers.filter_by_city(customers_df, payload).select("customer_id"), [(2,)]
    )
    customers.create_city_view(customers_df, payload, "attacked")
    assert_rows_equal(spark.sql("SELECT customer_id FROM attacked"), [(2,)])


def test_cities_sort_in_dictionary_order_but_deduplicate_by_code_point(spark):
    decomposed = "A\N{COMBINING RING ABOVE}ba"
    sorted_cities = [
        None,
        "",
        "9a",
        "a b",
        "aba",
        "Aba",
        decomposed,
        "Åba",
        "Ada",
        "Ada ",
    ]
    cities_df = customers.build_city_list(
        make_customers(spark, *sorted_cities[::-1]), make_customers(spark, "Aba")
    )
    assert_rows_equal(cities_df, enumerate(sorted_cities, start=1))


def test_peers_require_exact_city_match(spark):
    customers_df = make_customers(spark, "A", "a", "A", None, None, "A", "", "")
    peers = customers.count_city_peers(customers_df).select(
        "customer_id", "n_peers", "place_in_city"
    )
    assert_rows_equal(peers, [(1, 2, 1), (3, 2, 2), (6, 2, 3), (7, 1, 1), (8, 1, 2)])
    assert_rows_equal(
        customers.find_customer_peers(customers_df, 3).select("customer_id"),
        [(1,), (6,)],
    )
    assert_rows_equal(customers.find_customer_peers(customers_df, 4), [])


@pytest.mark.parametrize("ordering, is_certain", [([1, 1], True), ([1, None], False)])
def test_null_customer_id_marks_customers_without_orders_as_uncertain(
    spark, ordering, is_certain
):
    orders_df = make_input_table(
        spark, "trade_orders", ({"customer_id": id_} for id_ in ordering)
    )
    unmatched_df = orders.find_customers_without_orders(
        make_customers(spark, "A", "B"), orders_df
    )
    assert_rows_equal(unmatched_df, [(2, None, is_certain)])


def test_price_summary_without_products(spark):
    parts = make_input_table(spark, "part", [])
    lines = make_input_table(spark, "lineitem", [{"l_quantity": 1.0}])
    assert_rows_equal(
        products.summarize_prices(parts, lines, 10, 20), [(0, None, None, None, None)]
    )


def test_product_load_is_idempotent_and_rejects_duplicate_keys(spark):
    db_name = create_scratch_database(spark, "trade")
    spark.range(3).write.saveAsTable(f"{db_name}.other")
    parts = make_input_table(spark, "part", [{"p_partkey": 1}])
    lines = make_input_table(
        spark, "lineitem", [{"l_orderkey": 7, "l_partkey": key} for key in (1, 2)]
    )
    for _ in range(2):
        product_tables.load_products(db_name, parts, lines)
    with pytest.raises(ConstraintError):
        product_tables.load_products(db_name, parts.union(parts), lines.limit(0))
    violations = product_tables.count_foreign_key_violations(
        db_name, make_input_table(spark, "orders", [])
    )
    expected = [("product_id", 2, 1), ("order_id", 2, 2)]
    assert_rows_equal(violations.select("column_name", "n_rows", "n_broken"), expected)
    assert spark.table(f"{db_name}.other").count() == 3


@pytest.fixture(scope="module")
def product_database(spark):
    db_name = create_scratch_database(spark, "trade")
    parts = make_input_table(spark, "part", [{"p_partkey": 1, "p_name": "Nut"}])
    keys = [(7, 1), (7, 1), (8, 1), (8, 2), (None, 1), (None, None)]
    lines = make_input_table(
        spark, "lineitem", [{"l_orderkey": o, "l_partkey": p} for o, p in keys]
    )
    product_tables.load_products(db_name, parts, lines)
    return db_name


def test_order_lines_are_shuffled_only_for_product_join(spark, product_database):
    orders_df = spark.range(100).toDF("o_orderkey")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            product_tables.flag_orphaned_order_lines(product_database, orders_df)
        )
    assert plan.count("SortMergeJoin") == plan.count("SortMergeJoin [product_id") == 1


@pytest.mark.parametrize("max_bytes", [0, 1024])
@pytest.mark.parametrize("ids", [[], [7, 7, None, 9]])
def test_null_and_unmatched_order_ids_are_flagged_as_missing(
    spark, product_database, monkeypatch, ids, max_bytes
):
    monkeypatch.setattr(product_tables, "MAX_MISSING_ORDER_BYTES", max_bytes)
    orders_df = make_input_table(spark, "orders", [{"o_orderkey": key} for key in ids])
    lines = product_tables.flag_orphaned_order_lines(product_database, orders_df)
    expected = [(7, "Nut", False, not ids)] * 2 + [
        (8, "Nut", False, True),
        (8, None, True, True),
    ]
    expected += [(None, "Nut", False, True), (None, None, False, True)]
    columns = ["order_id", "product_name", "product_missing", "order_missing"]
    assert_rows_equal(lines.select(*columns), expected)
