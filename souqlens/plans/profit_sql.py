"""DuckDB SQL restatements of the line-level profit tables."""

from souqlens.plans.sqltext import cents, from_cents, pct

LINES = "lines AS (SELECT DISTINCT ON (item_id) * FROM order_lines)"


def _share(amount: str) -> str:
    """Cents of ``amount`` for each line of ``weighed``, rounded down and then topped up one by one."""
    return f"""{amount}_floor AS (
  SELECT *, {amount} * w // total AS part, {amount} * w % total AS rest FROM weighed
), {amount}_share AS (
  SELECT item_id, part + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY rest DESC, item_id)
    <= {amount} - sum(part) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END AS share
  FROM {amount}_floor
)"""


SALES_FACT_LINES_SQL = f"""
WITH {LINES},
joined AS (
  SELECT l.*, o.order_date, o.customer_id, CAST({cents('o.shipping_cost_sar')} AS HUGEINT) AS shipping, CAST({cents('o.tax_sar')} AS HUGEINT) AS tax,
    CAST({cents('coalesce(l.item_total_sar, 0)')} AS HUGEINT) AS value
  FROM lines l JOIN order_headers o USING (order_id)
), weighed AS (
  SELECT *, CASE WHEN sum(value) OVER g = 0 THEN 1 ELSE value END AS w,
    CASE WHEN sum(value) OVER g = 0 THEN count(*) OVER g ELSE sum(value) OVER g END AS total
  FROM joined WINDOW g AS (PARTITION BY order_id)
), {_share('shipping')}, {_share('tax')}
SELECT j.item_id, j.order_id, j.order_date, j.customer_id, s.customer_segment, j.product_id, j.category, j.quantity, j.item_total_sar,
  CAST({from_cents('a.share')} AS DECIMAL(18,2)) AS shipping_share, CAST({from_cents('b.share')} AS DECIMAL(18,2)) AS tax_share,
  CAST(j.item_total_sar - j.quantity * p.cost_price_sar AS DECIMAL(38,2)) AS net_profit
FROM joined j JOIN shipping_share a USING (item_id) JOIN tax_share b USING (item_id)
LEFT JOIN shoppers s ON s.customer_id = j.customer_id LEFT JOIN products p ON p.product_id = j.product_id
"""

PROFIT_AT_SALE_COST_SQL = f"""
WITH {LINES},
entries AS (SELECT product_id, valid_from, arg_max(struct_pack(c := cost_price_sar), cost_id).c AS cost FROM product_costs GROUP BY ALL),
sold AS (SELECT l.*, o.order_date FROM lines l JOIN order_headers o USING (order_id)),
priced AS (
  SELECT s.*, CASE WHEN s.quantity IS NOT NULL AND s.item_total_sar IS NOT NULL THEN e.cost END AS cost
  FROM sold s ASOF LEFT JOIN entries e ON s.product_id = e.product_id AND s.order_date >= e.valid_from
), months AS (
  SELECT year(order_date) AS sales_year, month(order_date) AS sales_month, category, count(*) AS total_lines, count(cost) AS costed_lines,
    sum(CASE WHEN cost IS NOT NULL THEN {cents('item_total_sar')} END) AS revenue,
    sum({cents('item_total_sar')} - quantity * {cents('cost')}) AS profit
  FROM priced GROUP BY ALL
)
SELECT CAST(sales_year AS INT) AS sales_year, CAST(sales_month AS INT) AS sales_month, category, total_lines, costed_lines,
  {from_cents('revenue')} AS line_revenue, {from_cents('profit')} AS net_profit, {pct('profit', 'revenue')} AS profit_margin_percent
FROM months
"""

MONTHLY_INCOME_STATEMENT_SQL = f"""
WITH {LINES},
entries AS (SELECT product_id, valid_from, arg_max(struct_pack(c := cost_price_sar), cost_id).c AS cost FROM product_costs GROUP BY ALL),
back AS (SELECT item_id, min(return_date) AS back FROM line_returns GROUP BY item_id),
sold AS (
  SELECT l.*, o.order_date FROM lines l JOIN order_headers o USING (order_id)
  WHERE quantity IS NOT NULL AND item_total_sar IS NOT NULL AND coalesce(lower(trim(order_status)), '') <> 'cancelled'
), priced AS (
  SELECT s.order_date, b.back, {cents('s.quantity * s.unit_price_sar')} AS gross, {cents('s.item_total_sar')} AS paid,
    {cents('s.quantity * coalesce(e.cost, p.cost_price_sar, 0)')} AS cost
  FROM sold s ASOF LEFT JOIN entries e ON s.product_id = e.product_id AND s.order_date >= e.valid_from
  LEFT JOIN products p ON p.product_id = s.product_id LEFT JOIN back b ON b.item_id = s.item_id
), booked AS (
  SELECT date_trunc('month', order_date) AS month, gross, paid, cost, 0 AS refund, 0 AS returned FROM priced
  UNION ALL SELECT date_trunc('month', back), 0, 0, 0, paid, cost FROM priced WHERE back IS NOT NULL
)
SELECT CAST(month AS DATE) AS month, {from_cents('sum(gross)')} AS gross_sales, {from_cents('sum(gross - paid)')} AS discounts,
  {from_cents('sum(refund)')} AS refunds, {from_cents('sum(paid - refund)')} AS net_sales, {from_cents('sum(cost)')} AS cost_of_sales,
  {from_cents('sum(returned)')} AS returned_cost, {from_cents('sum(paid - refund - cost + returned)')} AS net_profit
FROM booked GROUP BY month
"""

PRICE_REALISATION_SQL = f"""
WITH {LINES},
months AS (
  SELECT year(order_date) AS sales_year, month(order_date) AS sales_month, l.category, count(*) AS lines, sum(l.quantity) AS units,
    sum(l.quantity * {cents('p.unit_price_sar')}) AS listed, sum(l.quantity * {cents('l.unit_price_sar')}) AS sold, sum({cents('l.item_total_sar')}) AS net
  FROM lines l JOIN order_headers o USING (order_id) JOIN products p ON p.product_id = l.product_id
  WHERE l.quantity IS NOT NULL AND l.item_total_sar IS NOT NULL AND p.unit_price_sar IS NOT NULL GROUP BY ALL
)
SELECT CAST(sales_year AS INT) AS sales_year, CAST(sales_month AS INT) AS sales_month, category, lines, CAST(units AS BIGINT) AS units,
  {from_cents('listed')} AS list_value, {from_cents('sold')} AS sale_value, {from_cents('net')} AS net_revenue,
  {pct('sold', 'listed')} AS price_ratio_percent, {pct('net', 'listed')} AS realisation_percent, {pct('listed - net', 'listed')} AS discount_depth_percent
FROM months
"""


def _per_unit(total: str) -> str:
    """Cents of ``total`` divided by last year's units, rounded half away from zero."""
    return f"sign({total}) * sign(q0) * ((2 * abs({total}) + abs(q0)) // (2 * abs(q0)))"


PROFIT_CHANGE_DRIVERS_SQL = f"""
WITH {LINES},
entries AS (SELECT product_id, valid_from, arg_max(struct_pack(c := cost_price_sar), cost_id).c AS cost FROM product_costs GROUP BY ALL),
sold AS (
  SELECT l.*, o.order_date FROM lines l JOIN order_headers o USING (order_id)
  WHERE quantity IS NOT NULL AND item_total_sar IS NOT NULL AND coalesce(lower(trim(order_status)), '') <> 'cancelled'
), y AS (
  SELECT s.product_id, p.category, year(s.order_date) AS y, CAST(sum(s.quantity) AS HUGEINT) AS q, sum({cents('s.quantity * s.unit_price_sar')}) AS l,
    sum({cents('s.item_total_sar')}) AS r, sum({cents('s.quantity * coalesce(e.cost, p.cost_price_sar, 0)')}) AS c
  FROM sold s ASOF LEFT JOIN entries e ON s.product_id = e.product_id AND s.order_date >= e.valid_from
  LEFT JOIN products p ON p.product_id = s.product_id GROUP BY ALL
), pairs AS (
  SELECT coalesce(b.y, a.y + 1) AS sales_year, coalesce(a.category, b.category) AS category, coalesce(a.q, 0) AS q0, coalesce(b.q, 0) AS q1,
    coalesce(a.l, 0) AS l0, coalesce(b.l, 0) AS l1, coalesce(a.r, 0) AS r0, coalesce(b.r, 0) AS r1, coalesce(a.c, 0) AS c0, coalesce(b.c, 0) AS c1
  FROM y a FULL JOIN y b ON a.product_id = b.product_id AND coalesce(a.category, '') = coalesce(b.category, '') AND b.y = a.y + 1
), effects AS (
  SELECT *, r1 - c1 - r0 + c0 AS change, q0 <> 0 AND q1 <> 0 AS kept,
    CASE WHEN kept THEN {_per_unit('l1 * q0 - l0 * q1')} ELSE 0 END AS price, CASE WHEN kept THEN {_per_unit('(r1 - l1) * q0 - (r0 - l0) * q1')} ELSE 0 END AS discount, CASE WHEN kept THEN {_per_unit('c0 * q1 - c1 * q0')} ELSE 0 END AS cost
  FROM pairs WHERE sales_year > (SELECT min(y) FROM y) AND sales_year <= (SELECT max(y) FROM y)
)
SELECT CAST(sales_year AS INT) AS sales_year, category, {from_cents('sum(r0 - c0)')} AS profit_before, {from_cents('sum(r1 - c1)')} AS profit_after,
  {from_cents('sum(CASE WHEN kept THEN change - price - discount - cost ELSE 0 END)')} AS volume_effect, {from_cents('sum(price)')} AS price_effect,
  {from_cents('sum(discount)')} AS discount_effect, {from_cents('sum(cost)')} AS cost_effect,
  {from_cents('sum(CASE WHEN q0 = 0 THEN change ELSE 0 END)')} AS new_products,
  {from_cents('sum(CASE WHEN q0 <> 0 AND q1 = 0 THEN change ELSE 0 END)')} AS dropped_products
FROM effects GROUP BY ALL
"""
