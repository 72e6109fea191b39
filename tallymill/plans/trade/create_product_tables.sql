/* Products and order lines, created afresh in the database bound to the marker below.
   Parquet tables enforce no keys, so they are declared as properties, and the load checks them. */

DROP TABLE IF EXISTS IDENTIFIER(:database || '.trade_order_lines');
DROP TABLE IF EXISTS IDENTIFIER(:database || '.trade_products');

CREATE TABLE IDENTIFIER(:database || '.trade_products') (
    product_id   BIGINT,
    product_name STRING,
    price        DOUBLE DEFAULT 0
) USING parquet
TBLPROPERTIES ('primary_key' = 'product_id');

CREATE TABLE IDENTIFIER(:database || '.trade_order_lines') (
    order_line_id BIGINT,
    order_id      BIGINT,
    product_id    BIGINT,
    quantity      DOUBLE
) USING parquet
TBLPROPERTIES (
    'primary_key'            = 'order_line_id',
    'foreign_key.order_id'   = 'orders.o_orderkey',
    'foreign_key.product_id' = 'trade_products.product_id'
);
