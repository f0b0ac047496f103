SELECT medicine_id, branch, stock_quantity, expiry_date,
       CASE WHEN expiry_date < DATE '2024-01-01' THEN 'Expired'
            WHEN stock_quantity < 20 THEN 'Low Stock'
            ELSE 'In Stock' END AS inventory_status
FROM medicines
