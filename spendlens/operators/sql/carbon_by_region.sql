WITH cr AS (
  SELECT region_code, SUM(COALESCE(total_lbm_emissions_value, 0)) AS e, COUNT(DISTINCT product_code) AS p
  FROM carbon WHERE region_code IS NOT NULL AND trim(region_code) <> '' GROUP BY region_code),
cbr AS (SELECT trim(region_code) AS region, CAST(SUM(e) AS DOUBLE) AS emissions, CAST(SUM(p) AS BIGINT) AS products
        FROM cr GROUP BY 1)
SELECT * FROM cbr
