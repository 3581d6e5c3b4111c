WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing),
u AS (
  SELECT * FROM b
  WHERE usage_date BETWEEN DATE '{start}' AND DATE '{end}'
    AND line_item_line_item_type IS NOT NULL
    AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount')),
a AS (SELECT usage_date, line_item_usage_account_id AS acc, SUM(c) AS s, MAX(line_item_usage_account_name) AS nm
      FROM u GROUP BY 1, 2)
SELECT usage_date, COALESCE(nm, acc) AS label, CAST(SUM(s) AS DECIMAL(38,10)) AS cost FROM a GROUP BY 1, 2
