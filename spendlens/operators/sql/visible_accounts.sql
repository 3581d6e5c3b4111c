WITH acc AS (SELECT accountId AS account_id, COALESCE(name, accountId) AS account_name,
                    COALESCE(accountType, 'standalone') AS account_type FROM accounts),
us AS (SELECT id AS user_id, COALESCE(list_contains(groups, 'Admins'), FALSE) AS is_admin FROM portal_users)
SELECT DISTINCT * FROM (
  SELECT us.user_id, acc.account_id, acc.account_name, acc.account_type, us.is_admin
  FROM us CROSS JOIN acc WHERE us.is_admin
  UNION ALL
  SELECT us.user_id, acc.account_id, acc.account_name, acc.account_type, us.is_admin
  FROM us JOIN account_grants g ON g.userId = us.user_id JOIN acc ON acc.account_id = g.accountId
  WHERE NOT us.is_admin)
