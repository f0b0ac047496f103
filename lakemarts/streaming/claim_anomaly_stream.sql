WITH claims AS (SELECT DISTINCT claim_id, bill_id, claimed_amount FROM insurance_claims),
bills AS (SELECT DISTINCT bill_id, bill_amount FROM hospital_bills WHERE bill_id IS NOT NULL),
t AS (
  SELECT c.claim_id, c.bill_id, b.bill_amount, c.claimed_amount,
         (b.bill_amount - c.claimed_amount) / nullif(b.bill_amount, 0) * 100 AS gap
  FROM claims c JOIN bills b ON c.bill_id = b.bill_id
)
SELECT claim_id, bill_id, bill_amount, claimed_amount, round(bill_amount - claimed_amount, 2) AS difference,
       CASE WHEN gap > 20 THEN 'HIGH ANOMALY' WHEN gap > 10 THEN 'MEDIUM ANOMALY' ELSE 'NORMAL' END AS anomaly_flag
FROM t
