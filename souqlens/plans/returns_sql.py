"""DuckDB SQL restatement of the return timing report."""

from souqlens.plans.sqltext import ratio

RETURN_TIMING_SQL = f"""
WITH first AS (SELECT item_id, min(return_date) AS back FROM line_returns GROUP BY item_id),
kept AS (
  SELECT category, return_reason, date_diff('day', delivery_date, back) AS days
  FROM (SELECT DISTINCT ON (item_id) * FROM order_lines) l JOIN first USING (item_id) JOIN order_headers o USING (order_id)
  WHERE delivery_date IS NOT NULL
)
SELECT category, return_reason, count(*) AS returned_lines, count(*) FILTER (days < 0) AS before_delivery,
  {ratio('sum(days) FILTER (days >= 0)', 'count(*) FILTER (days >= 0)')} AS mean_days,
  median(days) FILTER (days >= 0) AS median_days, CAST(quantile_disc(days, 0.9) FILTER (days >= 0) AS INT) AS p90_days
FROM kept GROUP BY ALL
"""
