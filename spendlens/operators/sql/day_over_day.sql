WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing),
u AS (
  SELECT * FROM b
  WHERE usage_date BETWEEN DATE '{start}' AND DATE '{end}'
    AND line_item_line_item_type IS NOT NULL
    AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount')),
t AS (SELECT usage_date, CAST(SUM(ROUND(c * 100, 0)) / 100 AS DECIMAL(38,2)) AS cost FROM u GROUP BY 1),
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY usage_date DESC) AS rn FROM t),
l AS (SELECT usage_date, cost FROM ranked WHERE rn = 1),
p AS (SELECT usage_date, cost FROM ranked WHERE rn = 2),
one AS (SELECT 1 AS k)
SELECT l.usage_date AS last_day, l.cost AS last_cost, p.usage_date AS prev_day, p.cost AS prev_cost,
       CASE WHEN p.cost > 0 THEN 100.0 * (CAST(l.cost AS DOUBLE) - CAST(p.cost AS DOUBLE)) / CAST(p.cost AS DOUBLE) END
         AS change_pct,
       CAST(ROUND(100.0 * day(DATE '{as_of}') / day(last_day(DATE '{as_of}'))) AS INTEGER) AS month_progress
FROM one LEFT JOIN l ON TRUE LEFT JOIN p ON TRUE
