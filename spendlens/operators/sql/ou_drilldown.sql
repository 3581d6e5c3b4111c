WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing),
u AS (
  SELECT * FROM b
  WHERE usage_date BETWEEN DATE '{start}' AND DATE '{end}'
    AND line_item_line_item_type IS NOT NULL
    AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount')),
summ AS (
  SELECT COALESCE(cost_category['a_w_s_organization'], 'Uncategorized') AS ou, COUNT(DISTINCT line_item_usage_account_id) AS account_count, CAST(ROUND(SUM(c), 2) AS DECIMAL(38,2)) AS total_cost
  FROM u GROUP BY 1 HAVING SUM(c) > 0),
byp AS (
  SELECT COALESCE(cost_category['a_w_s_organization'], 'Uncategorized') AS ou, line_item_product_code AS product_code,
         COALESCE(MAX(product['product_name']), line_item_product_code, 'Unknown') AS service_name, SUM(c) AS s
  FROM u GROUP BY 1, 2),
top AS (
  SELECT ou, product_code, service_name, CAST(ROUND(s, 2) AS DECIMAL(38,2)) AS cost FROM byp
  QUALIFY ROW_NUMBER() OVER (PARTITION BY ou ORDER BY s DESC, product_code ASC NULLS LAST) = 1),
det AS (
  SELECT COALESCE(cost_category['a_w_s_organization'], 'Uncategorized') AS ou, line_item_usage_account_id AS account_id,
         COALESCE(MAX(line_item_usage_account_name), line_item_usage_account_id) AS account_name, CAST(ROUND(SUM(c), 2) AS DECIMAL(38,2)) AS cost
  FROM u GROUP BY 1, 2 HAVING SUM(c) > 0),
st AS (SELECT SUM(total_cost) AS allc, COUNT(CASE WHEN ou <> 'Uncategorized' THEN 1 END) AS cnt FROM summ)
SELECT det.ou, summ.total_cost AS ou_cost,
       CASE WHEN st.allc > 0 THEN 100 * CAST(summ.total_cost AS DOUBLE) / CAST(st.allc AS DOUBLE) ELSE 0 END AS ou_share,
       COALESCE(top.service_name, 'N/A') AS top_service, det.account_id, det.account_name, det.cost AS account_cost,
       CASE WHEN summ.total_cost > 0 THEN 100 * CAST(det.cost AS DOUBLE) / CAST(summ.total_cost AS DOUBLE) ELSE 0 END
         AS account_share,
       CAST(st.cnt AS BIGINT) AS ou_count
FROM det JOIN summ USING (ou) LEFT JOIN top USING (ou) CROSS JOIN st
