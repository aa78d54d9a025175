"""DuckDB reference queries for the data mining plans that have deterministic results."""

from salesmart.model_sql import STAR_SCHEMA

DISCOUNT_RESPONSE = f"""{STAR_SCHEMA}
SELECT productid, count(*) AS lines, regr_intercept(quantity, discount_pct) AS intercept,
       regr_slope(quantity, discount_pct) AS slope,
       CASE WHEN count(DISTINCT quantity) > 1 THEN regr_r2(quantity, discount_pct) END AS r_squared
FROM fact WHERE quantity > 0 AND discount_pct >= 0 AND discount_pct < 1
GROUP BY productid HAVING lines >= 30 AND count(DISTINCT discount_pct) > 1
"""

_BASKET_ITEMS_CTE = "WITH RECURSIVE members AS (SELECT DISTINCT order_id, product_id FROM order_details)"

PRODUCT_AFFINITY = f"""{_BASKET_ITEMS_CTE},
links AS MATERIALIZED (
    SELECT a.product_id AS sender, b.product_id AS receiver,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
),
linked AS (SELECT sender AS productid, count(*) AS neighbours, 1 / count(*) OVER () AS even FROM links GROUP BY 1),
scores(step, productid, even, score) AS (
    SELECT 0, productid, even, even FROM linked
    UNION ALL
    SELECT step + 1, receiver, even, 0.15 * even + 0.85 * sum(score * share)
    FROM scores JOIN links ON sender = productid WHERE step < 20 GROUP BY step, receiver, even
)
SELECT productid, neighbours, score FROM scores JOIN linked USING (productid) WHERE step = 20
"""

FREQUENT_ITEMSETS = f"""{_BASKET_ITEMS_CTE},
totals AS (SELECT count(DISTINCT order_id) AS all_orders, greatest(5, all_orders / 1000) AS needed FROM members),
counted AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS sold FROM members, totals QUALIFY sold >= needed
),
held(order_id, ids, last, orders, chance) AS (
    SELECT order_id, [product_id], product_id, sold, sold / all_orders FROM counted
    UNION ALL
    SELECT order_id, list_append(ids, product_id), product_id,
           count(*) OVER (PARTITION BY ids, product_id) AS together, chance * sold / all_orders
    FROM held JOIN counted USING (order_id) WHERE product_id > last QUALIFY together >= needed
)
SELECT DISTINCT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, orders,
       orders / all_orders AS support, support / chance AS lift
FROM held, totals WHERE len(ids) > 1
"""
