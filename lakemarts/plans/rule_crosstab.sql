WITH stock AS (
  SELECT 'stock' AS subject,
         CASE WHEN stock_quantity < 150 THEN 'LOW STOCK' ELSE 'SUFFICIENT' END AS analysis_label,
         CASE WHEN expiry_date < DATE '2024-01-01' THEN 'Expired'
              WHEN stock_quantity < 20 THEN 'Low Stock' ELSE 'In Stock' END AS generator_label
  FROM medicines
), pairs AS (
  SELECT (b.bill_amount - c.claimed_amount) / nullif(b.bill_amount, 0) * 100 AS gap,
         c.claimed_amount / nullif(b.bill_amount, 0) AS coverage
  FROM hospital_bills b JOIN insurance_claims c ON b.bill_id = c.bill_id
), billing AS (
  SELECT 'billing' AS subject,
         CASE WHEN gap > 20 THEN 'HIGH ANOMALY' WHEN gap > 10 THEN 'MEDIUM ANOMALY' ELSE 'NORMAL' END,
         CASE WHEN coverage < 0.56 THEN 'HIGH' WHEN coverage < 0.75 THEN 'MEDIUM' ELSE 'NORMAL' END
  FROM pairs
), j AS (
  SELECT a.credit_score, h.previous_defaults, h.missed_payments, a.income,
         round_even(l.loan_amount / nullif(CAST(l.tenure_months AS DOUBLE), 0), 2) AS emi
  FROM loan_applicants a JOIN loan_details l ON a.applicant_id = l.applicant_id
  JOIN loan_history h ON a.applicant_id = h.applicant_id
), d AS (
  SELECT *, round_even(emi * 12 / nullif(income, 0), 4) AS dti FROM j
), p AS (
  SELECT *, (CASE WHEN credit_score < 550 THEN 3 WHEN credit_score < 650 THEN 2 WHEN credit_score < 750 THEN 1 ELSE 0 END)
         + (CASE WHEN dti > 0.5 THEN 3 WHEN dti > 0.35 THEN 2 ELSE 0 END)
         + (CASE WHEN missed_payments > 6 THEN 3 WHEN missed_payments > 2 THEN 2 ELSE 0 END) AS risk_points
  FROM d
), loans AS (
  SELECT 'loans' AS subject,
         CASE WHEN credit_score < 600 OR previous_defaults > 1 THEN 'HIGH RISK'
              WHEN credit_score < 700 OR previous_defaults = 1 THEN 'MEDIUM RISK' ELSE 'LOW RISK' END,
         CASE WHEN risk_points >= 8 THEN 'HIGH' WHEN risk_points >= 4 THEN 'MEDIUM' ELSE 'LOW' END
  FROM p
), u AS (SELECT * FROM stock UNION ALL SELECT * FROM billing UNION ALL SELECT * FROM loans)
SELECT subject, analysis_label, generator_label, CAST(count(*) AS BIGINT) AS count
FROM u GROUP BY 1, 2, 3
