"""DuckDB SQL equivalents of the trade queries."""

from tallymill.sources.tables import SCHEMAS

LOADED_COLUMNS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, {number} AS column_no,
       '{data_type}' AS data_type, count(*) AS n_rows, count({name}) AS non_null
FROM {table}"""
    for table in ("trade_customers", "trade_suppliers", "trade_orders")
    for number, (name, data_type) in enumerate(
        map(str.split, SCHEMAS[table].split(",")), start=1
    )
)

_VIOLATION_PREDICATES = {
    "primary_key": "{0} IS NULL OR count(*) OVER (PARTITION BY {0}) > 1",
    "not_null": "{0} IS NULL",
    "foreign_key": "{0} IS NOT NULL AND {0} NOT IN (SELECT customer_id FROM trade_customers)",
}

CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS rule_kind,
       count(*) AS n_rows, count(*) FILTER (breaks) AS n_broken
FROM (SELECT {_VIOLATION_PREDICATES[kind].format(column)} AS breaks FROM {table})"""
    for table, column, kind in (
        ("trade_customers", "customer_id", "primary_key"),
        ("trade_orders", "order_id", "primary_key"),
        ("tweets", "tweet_id", "primary_key"),
        ("trade_customers", "customer_name", "not_null"),
        ("trade_customers", "address", "not_null"),
        ("trade_customers", "city", "not_null"),
        ("trade_customers", "postal_code", "not_null"),
        ("trade_customers", "country", "not_null"),
        ("trade_orders", "customer_id", "foreign_key"),
    )
)

CUSTOMERS_AFTER_CHANGES = """
WITH newest AS (SELECT coalesce(max(customer_id), 0) + 1 AS id FROM trade_customers),
inserted AS (
    SELECT * FROM trade_customers
    UNION ALL SELECT id, 'Vessel Goods', NULL, NULL, 'Lunmere', NULL, 'Veldoria' FROM newest
)
SELECT * REPLACE (if(city = 'Lunmere', 'Desk North', contact_name) AS contact_name,
                  if(city = 'Lunmere', 'New Lunmere', city) AS city)
FROM inserted WHERE country IS DISTINCT FROM 'Quelmark'
UNION ALL
SELECT (SELECT id FROM newest) + row_number() OVER (ORDER BY supplier_id), supplier_name,
       NULL, NULL, city, NULL, country
FROM trade_suppliers"""

CUSTOMER_SEARCH_RESULTS = """
SELECT customer_id, customer_name, address, city, country FROM trade_customers
WHERE regexp_matches(customer_name, '^[LRWlrw]') AND city <> 'Lunmere' AND address IS NOT NULL
  AND country IN ('Veldoria', 'Ostrevia', 'Quelmark')"""

CUSTOMERS_NAMED_LIKE = """
SELECT * FROM trade_customers
WHERE regexp_matches(customer_name, '(?s)^[bB].[lL]')
   OR regexp_matches(contact_name, '(?s)^[bB].[lL]')"""

BUSINESS_PARTNERS = """
SELECT 'customer' AS role, customer_id AS partner_id, customer_name AS partner_name, city, country
FROM trade_customers
UNION ALL SELECT 'supplier', supplier_id, supplier_name, city, country FROM trade_suppliers"""

HOME_MARKET_LOCATIONS = """
SELECT city, country FROM trade_customers WHERE country = 'Veldoria' OR country = 'Ostrevia'
UNION
SELECT city, country FROM trade_suppliers WHERE country = 'Veldoria' OR country = 'Ostrevia'"""

LUNMERE_CUSTOMERS = "SELECT * FROM trade_customers WHERE city = 'Lunmere'"

VELDORIA_CUSTOMERS = "SELECT * FROM trade_customers WHERE country = 'Veldoria'"

MAILING_LIST = """
SELECT customer_id, customer_name, address || postal_code || city || country AS full_address,
       row_number() OVER (
           ORDER BY CASE WHEN city IS NULL THEN country ELSE city END NULLS FIRST, customer_id)
           AS list_no
FROM trade_customers"""

CITY_PEERS = """
SELECT city, customer_id, customer_name, count(*) OVER (PARTITION BY city) - 1 AS n_peers,
       row_number() OVER (PARTITION BY city ORDER BY customer_id) AS place_in_city
FROM trade_customers WHERE city IS NOT NULL QUALIFY n_peers > 0"""

CITIES_IN_DICTIONARY_ORDER = """
SELECT row_number() OVER (ORDER BY icu_sort_key(city, 'en_US') NULLS FIRST, city) AS list_no, city
FROM (SELECT city FROM trade_customers UNION SELECT city FROM trade_suppliers)"""

COUNTRY_RANKING = """
SELECT row_number() OVER (ORDER BY count(*) DESC, country NULLS FIRST)::INT AS rank_no, country,
       count(*) AS customers
FROM trade_customers GROUP BY country HAVING count(*) > 5"""

_CUSTOMER_ORDER_JOIN_TEMPLATE = """
SELECT coalesce(o.customer_id, c.customer_id) AS customer_id, order_id, customer_name, order_date,
       CASE WHEN c.customer_id IS NULL THEN 'order_only'
            WHEN order_id IS NULL THEN 'customer_only' ELSE 'both' END AS match_kind
FROM trade_customers c {} JOIN trade_orders o ON c.customer_id = o.customer_id"""

CUSTOMER_ORDERS_FULL_JOIN = _CUSTOMER_ORDER_JOIN_TEMPLATE.format("FULL")
CUSTOMER_ORDERS_INNER_JOIN = _CUSTOMER_ORDER_JOIN_TEMPLATE.format("INNER")
CUSTOMER_ORDERS_LEFT_JOIN = _CUSTOMER_ORDER_JOIN_TEMPLATE.format("LEFT")
CUSTOMER_ORDERS_RIGHT_JOIN = _CUSTOMER_ORDER_JOIN_TEMPLATE.format("RIGHT")

ORDERS_BY_MONTH_AND_SHIPPER = """
SELECT strftime(order_date, '%Y-%m') AS order_month, year(order_date)::INT AS order_year,
       month(order_date)::INT AS month_no, shipper_id, count(*) AS n_orders,
       count(employee_id) AS with_employee
FROM trade_orders GROUP BY 1, 2, 3, 4"""

CUSTOMERS_WITHOUT_ORDERS = """
SELECT customer_id, customer_name,
       (customer_id NOT IN (SELECT customer_id FROM trade_orders)) IS TRUE AS is_certain
FROM trade_customers ANTI JOIN trade_orders USING (customer_id)"""

ORDERS_BY_NAME = """
SELECT customer_name, count(*) AS n_orders
FROM trade_orders LEFT JOIN trade_customers USING (customer_id)
GROUP BY 1 HAVING count(*) > 25"""

PRICE_SUMMARY = """
WITH sized AS (
    SELECT p_partkey, CASE WHEN isfinite(p_retailprice) THEN p_retailprice END AS price
    FROM part WHERE p_size BETWEEN 10 AND 20
)
SELECT count(*) AS products, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price,
       (SELECT sum(l_quantity) FROM lineitem
        WHERE isfinite(l_quantity) AND l_partkey IN (SELECT p_partkey FROM sized)) AS total_quantity
FROM sized"""

PRICE_LIST = """
SELECT p_brand, p_partkey, p_name, p_retailprice,
       row_number() OVER (ORDER BY p_brand NULLS FIRST, p_retailprice DESC NULLS LAST, p_partkey)
           AS list_no
FROM part"""

SUPPLIERS_OF_CHEAP_PRODUCTS = """
SELECT s_suppkey, s_name FROM supplier
WHERE EXISTS (SELECT 1 FROM lineitem JOIN part ON l_partkey = p_partkey
              WHERE l_suppkey = s_suppkey AND p_retailprice < 900.05)"""

PRODUCTS_ORDERED_IN_TENS = """
WITH tens AS (SELECT DISTINCT l_partkey FROM lineitem WHERE l_quantity = 10)
SELECT p_partkey, p_name, EXISTS (SELECT 1 FROM tens WHERE l_partkey = p_partkey) AS equals_any,
       NOT EXISTS (SELECT 1 FROM tens WHERE l_partkey <> p_partkey) AS equals_all
FROM part"""

LABELLED_ORDER_LINES = """
SELECT l_orderkey, l_linenumber,
       CASE WHEN isfinite(l_quantity) AND l_quantity > 30 THEN 'The quantity is greater than 30'
            WHEN l_quantity = 30 THEN 'The quantity is 30'
            ELSE 'The quantity is under 30' END AS quantity_text,
       CASE WHEN isfinite(l_extendedprice)
            THEN l_extendedprice * (1 + if(isfinite(l_tax), l_tax, 0)) END AS gross_price
FROM lineitem"""
