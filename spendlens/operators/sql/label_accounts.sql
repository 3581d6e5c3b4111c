SELECT accountId AS account_id,
       CASE WHEN name IS NOT NULL AND name <> '' AND name <> accountId THEN name
            ELSE 'Account ' || right(accountId, 4) END AS label,
       COALESCE(accountType, 'standalone') AS account_type
FROM accounts
