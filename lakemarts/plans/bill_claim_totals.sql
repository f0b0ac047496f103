WITH bills AS (SELECT DISTINCT bill_id, bill_amount FROM hospital_bills),
claims AS (SELECT DISTINCT * FROM insurance_claims WHERE bill_id IS NOT NULL),
per_bill AS (
  SELECT bill_id, CAST(count(DISTINCT claim_id) AS BIGINT) AS claims, CAST(sum(CAST(claimed_amount AS DECIMAL(20, 4))) AS DOUBLE) AS claimed_total
  FROM claims GROUP BY bill_id
),
t AS (
  SELECT b.bill_id, b.bill_amount, p.claims, p.claimed_total,
         (b.bill_amount - p.claimed_total) / nullif(b.bill_amount, 0) * 100 AS gap
  FROM bills b JOIN per_bill p ON b.bill_id = p.bill_id
)
SELECT bill_id, bill_amount, claims, claimed_total,
       round(bill_amount - claimed_total, 2) AS difference,
       CASE WHEN gap > 20 THEN 'HIGH ANOMALY' WHEN gap > 10 THEN 'MEDIUM ANOMALY' ELSE 'NORMAL' END AS anomaly_flag
FROM t
