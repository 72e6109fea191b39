"""Analysis of a trading company's customers, suppliers, orders and products."""
