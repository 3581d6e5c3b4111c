SELECT recommendation_id, date, account_id, action_type, implementation_effort, last_refresh_timestamp
FROM recommendations WHERE date = (SELECT MAX(date) FROM recommendations)
