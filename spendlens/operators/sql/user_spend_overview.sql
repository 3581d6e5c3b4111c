WITH acc AS (SELECT DISTINCT accountId AS account_id FROM accounts),
people AS (SELECT id AS user_id, COALESCE(list_contains(groups, 'Admins'), FALSE) AS is_admin FROM portal_users),
visible AS (
  SELECT DISTINCT user_id, account_id FROM people CROSS JOIN acc WHERE is_admin
  UNION
  SELECT DISTINCT user_id, account_id FROM people JOIN account_grants g ON g.userId = user_id JOIN acc ON account_id = g.accountId WHERE NOT is_admin),
charges AS (
  SELECT line_item_usage_account_id AS account_id, COALESCE(product['product_name'], line_item_product_code, 'Unknown') AS service,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing
  WHERE CAST(timezone('UTC', line_item_usage_start_date) AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
    AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount')),
services AS (SELECT user_id, service, SUM(c) AS c FROM visible JOIN charges USING (account_id) GROUP BY ALL),
top AS (SELECT * FROM services QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY c DESC, service) = 1)
SELECT user_id, (SELECT COUNT(*) FROM visible v WHERE v.user_id = people.user_id) AS visible_accounts,
       CAST(COALESCE((SELECT SUM(c) FROM services s WHERE s.user_id = people.user_id), 0) AS DECIMAL(38,10)) AS total_cost,
       top.service AS top_service, CAST(top.c AS DECIMAL(38,10)) AS top_service_cost
FROM people LEFT JOIN top USING (user_id)
