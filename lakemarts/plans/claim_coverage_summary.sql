WITH pairs AS (
  SELECT c.claimed_amount / nullif(b.bill_amount, 0) AS coverage
  FROM hospital_bills b JOIN insurance_claims c ON b.bill_id = c.bill_id
)
SELECT CASE WHEN coverage < 0.56 THEN 'HIGH' WHEN coverage < 0.75 THEN 'MEDIUM' ELSE 'NORMAL' END AS coverage_band,
       CAST(count(*) AS BIGINT) AS count
FROM pairs
GROUP BY 1
