SELECT branch,
       CASE WHEN stock_quantity < 150 THEN 'LOW STOCK' ELSE 'SUFFICIENT' END AS stock_status,
       CAST(count(*) AS BIGINT) AS count
FROM medicines
GROUP BY 1, 2
ORDER BY branch NULLS FIRST, stock_status
