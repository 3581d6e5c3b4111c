SELECT identity_line_item_id, line_item_line_item_type AS line_item_type, line_item_unblended_cost AS cost
FROM billing
WHERE line_item_line_item_type IS NOT NULL
  AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit', 'EdpDiscount')
