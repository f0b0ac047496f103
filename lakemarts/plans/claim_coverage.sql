WITH pairs AS (
  SELECT b.bill_id, c.claim_id, b.bill_amount, c.claimed_amount,
         c.claimed_amount / nullif(b.bill_amount, 0) AS coverage
  FROM hospital_bills b JOIN insurance_claims c ON b.bill_id = c.bill_id
)
SELECT bill_id, claim_id, bill_amount, claimed_amount, coverage,
       CASE WHEN coverage < 0.56 THEN 'HIGH' WHEN coverage < 0.75 THEN 'MEDIUM' ELSE 'NORMAL' END AS coverage_band
FROM pairs
