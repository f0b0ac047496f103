WITH pairs AS (
  SELECT b.department, (b.bill_amount - c.claimed_amount) / nullif(b.bill_amount, 0) * 100 AS gap
  FROM hospital_bills b JOIN insurance_claims c ON b.bill_id = c.bill_id
)
SELECT department,
       CASE WHEN gap > 20 THEN 'HIGH ANOMALY' WHEN gap > 10 THEN 'MEDIUM ANOMALY' ELSE 'NORMAL' END AS anomaly_flag,
       CAST(count(*) AS BIGINT) AS count
FROM pairs
GROUP BY 1, 2
