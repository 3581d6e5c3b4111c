SELECT *, COUNT(*) AS copies FROM billing GROUP BY ALL
