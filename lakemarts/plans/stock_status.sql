SELECT *, CASE WHEN stock_quantity < 150 THEN 'LOW STOCK' ELSE 'SUFFICIENT' END AS stock_status
FROM medicines
