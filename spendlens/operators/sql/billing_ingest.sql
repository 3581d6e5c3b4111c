SELECT identity_line_item_id, line_item_usage_start_date,
       CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date, bill_billing_period_start_date,
       bill_payer_account_id, line_item_usage_account_id, line_item_usage_account_name, line_item_line_item_type,
       line_item_product_code, line_item_resource_id, line_item_usage_type, line_item_availability_zone,
       CAST(line_item_unblended_cost AS DECIMAL(28,10)) AS line_item_unblended_cost, bill_billing_entity,
       product_location, product_region_code, product, resource_tags, cost_category, TRUE AS has_tags
FROM billing
WHERE line_item_usage_start_date IS NOT NULL AND line_item_usage_account_id IS NOT NULL
  AND (line_item_unblended_cost IS NULL
       OR (NOT isnan(line_item_unblended_cost) AND NOT isinf(line_item_unblended_cost)
           AND abs(line_item_unblended_cost) < 1e18))
