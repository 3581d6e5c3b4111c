WITH b AS (
  SELECT *, CAST(timezone('UTC', line_item_usage_start_date) AS DATE) AS usage_date,
         COALESCE(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS c
  FROM billing),
uc AS (
  SELECT * FROM b
  WHERE usage_date BETWEEN DATE '{start}' AND DATE '{end}'
    AND line_item_line_item_type IS NOT NULL
    AND line_item_line_item_type NOT IN ('Refund', 'SppDiscount', 'Tax', 'Credit'))
SELECT CASE WHEN strpos(line_item_usage_type, 'EBS') > 0 THEN 'EBS'
            WHEN strpos(line_item_usage_type, 'NatGateway') > 0 THEN 'NAT Gateways'
            WHEN strpos(line_item_usage_type, 'BoxUsage') > 0 OR strpos(line_item_usage_type, 'SpotUsage') > 0
              OR strpos(line_item_usage_type, 'DedicatedUsage') > 0 THEN 'EC2 Instances'
            WHEN strpos(line_item_usage_type, 'DataTransfer') > 0 OR strpos(line_item_usage_type, 'AWS-In') > 0
              OR strpos(line_item_usage_type, 'AWS-Out') > 0 THEN 'Data Transfer'
            ELSE 'Other EC2' END AS category,
       CAST(ROUND(SUM(c), 2) AS DECIMAL(38,2)) AS total_cost
FROM uc WHERE line_item_product_code = 'AmazonEC2' GROUP BY 1 HAVING SUM(c) > 0
