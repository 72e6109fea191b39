-- A script for: tallymill sql DATA examples/busy_employees.sql --bind country=Veldoria

CREATE OR REPLACE TEMPORARY VIEW located_orders AS
SELECT order_id, employee_id, country
FROM trade_orders JOIN trade_customers USING (customer_id);

/* The employees who took more than one order from the bound country. */
SELECT employee_id, count(order_id) AS n_orders
FROM located_orders
WHERE country = :country
GROUP BY employee_id
HAVING n_orders > 1
ORDER BY n_orders DESC, employee_id;
