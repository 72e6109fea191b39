/* The trading company's tables, created afresh in the database bound to the marker below.
   Parquet tables declare no keys; the load checks them before it runs this script. */

DROP TABLE IF EXISTS IDENTIFIER(:database || '.trade_orders');
DROP TABLE IF EXISTS IDENTIFIER(:database || '.trade_suppliers');
DROP TABLE IF EXISTS IDENTIFIER(:database || '.trade_customers');

CREATE TABLE IDENTIFIER(:database || '.trade_customers') (
    customer_id   BIGINT,
    customer_name STRING,
    contact_name  STRING,
    address       STRING,
    city          STRING,
    postal_code   STRING,  -- Text; codes have leading zeros and letters.
    country       STRING
) USING parquet;

CREATE TABLE IDENTIFIER(:database || '.trade_suppliers') (
    supplier_id   BIGINT,
    supplier_name STRING,
    contact_name  STRING,
    address       STRING,
    city          STRING,
    postal_code   STRING,
    country       STRING,
    phone         STRING
) USING parquet;

CREATE TABLE IDENTIFIER(:database || '.trade_orders') (
    order_id    BIGINT,
    customer_id BIGINT,
    employee_id BIGINT,
    order_date  TIMESTAMP_NTZ DEFAULT localtimestamp(),  -- Only for inserts that omit it.
    shipper_id  BIGINT
) USING parquet;
