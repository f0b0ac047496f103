WITH j AS (
  SELECT a.applicant_id, l.loan_id, a.credit_score, h.missed_payments, a.income,
         round_even(l.loan_amount / nullif(CAST(l.tenure_months AS DOUBLE), 0), 2) AS emi
  FROM loan_applicants a JOIN loan_details l ON a.applicant_id = l.applicant_id JOIN loan_history h ON a.applicant_id = h.applicant_id
), d AS (
  SELECT *, round_even(emi * 12 / nullif(income, 0), 4) AS dti FROM j
), p AS (
  SELECT *, CAST((CASE WHEN credit_score < 550 THEN 3 WHEN credit_score < 650 THEN 2 WHEN credit_score < 750 THEN 1 ELSE 0 END)
         + (CASE WHEN dti > 0.5 THEN 3 WHEN dti > 0.35 THEN 2 ELSE 0 END)
         + (CASE WHEN missed_payments > 6 THEN 3 WHEN missed_payments > 2 THEN 2 ELSE 0 END) AS INTEGER) AS risk_points
  FROM d
)
SELECT applicant_id, loan_id, credit_score, dti, missed_payments, risk_points,
       CASE WHEN risk_points >= 8 THEN 'HIGH' WHEN risk_points >= 4 THEN 'MEDIUM' ELSE 'LOW' END AS risk_band
FROM p
