WITH stock AS (
  SELECT medicine_name, lower(trim(branch)) AS branch, sum(stock_quantity) - 150 AS surplus
  FROM (SELECT DISTINCT * FROM medicines)
  WHERE medicine_name IS NOT NULL AND branch IS NOT NULL AND stock_quantity IS NOT NULL
    AND coalesce(expiry_date >= DATE '2024-01-01', true)
  GROUP BY ALL
),
ranges AS (
  SELECT *, sum(abs(surplus)) OVER (PARTITION BY medicine_name, surplus > 0 ORDER BY branch) AS last_unit
  FROM stock WHERE surplus <> 0
),
paired AS (
  SELECT s.medicine_name, s.branch AS from_branch, r.branch AS to_branch,
         least(s.last_unit, r.last_unit)
           - greatest(s.last_unit - s.surplus, r.last_unit + r.surplus) AS units
  FROM ranges s JOIN ranges r ON s.medicine_name = r.medicine_name AND s.surplus > 0 AND r.surplus < 0
)
SELECT medicine_name, from_branch, to_branch, CAST(units AS BIGINT) AS units FROM paired WHERE units > 0
