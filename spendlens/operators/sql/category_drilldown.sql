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
  SELECT COALESCE(cost_category['product_category'], 'Uncategorized') AS category, COUNT(DISTINCT line_item_usage_account_id) AS account_count, CAST(ROUND(SUM(c), 2) AS DECIMAL(38,2)) AS total_cost
  FROM u GROUP BY 1 HAVING SUM(c) > 0),
byp AS (
  SELECT COALESCE(cost_category['product_category'], 'Uncategorized') AS category, line_item_product_code AS product_code,
         COALESCE(MAX(product['product_name']), line_item_product_code, 'Unknown') AS service_name, SUM(c) AS s
  FROM u GROUP BY 1, 2),
top AS (
  SELECT category, product_code, service_name, CAST(ROUND(s, 2) AS DECIMAL(38,2)) AS cost FROM byp
  QUALIFY ROW_NUMBER() OVER (PARTITION BY category ORDER BY s DESC, product_code ASC NULLS LAST) = 1),
det AS (SELECT category, product_code, service_name, CAST(ROUND(s, 2) AS DECIMAL(38,2)) AS cost FROM byp WHERE s > 0),
st AS (SELECT SUM(total_cost) AS allc, COUNT(CASE WHEN category <> 'Uncategorized' THEN 1 END) AS cnt FROM summ)
SELECT det.category, summ.total_cost AS category_cost,
       CASE WHEN st.allc > 0 THEN 100 * CAST(summ.total_cost AS DOUBLE) / CAST(st.allc AS DOUBLE) ELSE 0 END AS category_share,
       COALESCE(top.service_name, 'N/A') AS top_service, det.product_code, det.service_name, det.cost AS service_cost,
       CASE WHEN summ.total_cost > 0 THEN 100 * CAST(det.cost AS DOUBLE) / CAST(summ.total_cost AS DOUBLE) ELSE 0 END
         AS service_share,
       CAST(st.cnt AS BIGINT) AS category_count
FROM det JOIN summ USING (category) LEFT JOIN top USING (category) CROSS JOIN st
