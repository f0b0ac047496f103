WITH lines AS (SELECT DISTINCT * FROM medicines)
SELECT branch,
       CAST(count(DISTINCT medicine_id) AS BIGINT) AS lines,
       CAST(sum(stock_quantity) AS BIGINT) AS units,
       sum(CAST(stock_quantity AS DOUBLE) * unit_price) AS stock_value,
       coalesce(sum(CASE WHEN expiry_date < DATE '2024-01-01'
                         THEN CAST(stock_quantity AS DOUBLE) * unit_price END), 0.0) AS expired_value
FROM lines
GROUP BY branch
