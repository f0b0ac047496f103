WITH pairs AS (
  SELECT b.bill_id, c.claim_id, b.bill_amount, c.claimed_amount,
         (b.bill_amount - c.claimed_amount) / nullif(b.bill_amount, 0) * 100 AS gap
  FROM hospital_bills b JOIN insurance_claims c ON b.bill_id = c.bill_id
)
SELECT bill_id, claim_id, bill_amount, claimed_amount,
       round(bill_amount - claimed_amount, 2) AS difference,
       CASE WHEN gap > 20 THEN 'HIGH ANOMALY' WHEN gap > 10 THEN 'MEDIUM ANOMALY' ELSE 'NORMAL' END AS anomaly_flag
FROM pairs
