WITH lines AS (
  SELECT DISTINCT * FROM medicines
  WHERE expiry_date >= DATE '2024-01-01' AND expiry_date < DATE '2024-01-01' + 90
)
SELECT branch, CAST(count(*) AS BIGINT) AS lines, CAST(sum(stock_quantity) AS BIGINT) AS units,
       sum(CAST(stock_quantity AS DOUBLE) * unit_price) AS value
FROM lines GROUP BY branch
