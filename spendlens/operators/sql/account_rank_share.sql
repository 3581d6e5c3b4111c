WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing),
u AS (
  SELECT * FROM b
  WHERE usage_date BETWEEN DATE '{start}' AND DATE '{end}'
    AND line_item_line_item_type IS NOT NULL
    AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount')),
acct AS (
  SELECT line_item_usage_account_id AS account_id, MAX(line_item_usage_account_name) AS account_name,
         CAST(SUM(c) AS DECIMAL(38,10)) AS total_cost
  FROM u GROUP BY 1),
tot AS (SELECT ROUND(COALESCE(SUM(c), 0), 2) AS t FROM u)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_cost DESC, account_id ASC) AS INTEGER) AS rank, account_id,
       CASE WHEN account_name IS NOT NULL AND account_name <> '' AND account_name <> account_id THEN account_name
            ELSE 'Account ' || right(account_id, 4) END AS label,
       total_cost,
       CASE WHEN t > 0 THEN 100 * CAST(total_cost AS DOUBLE) / CAST(t AS DOUBLE) ELSE 0 END AS share_pct
FROM acct, tot
