WITH j AS (
  SELECT a.applicant_id, l.loan_id, l.loan_amount,
         CASE WHEN a.credit_score < 600 OR h.previous_defaults > 1 THEN 3
              WHEN a.credit_score < 700 OR h.previous_defaults = 1 THEN 2 ELSE 1 END AS r
  FROM loan_applicants a JOIN loan_details l ON a.applicant_id = l.applicant_id JOIN loan_history h ON a.applicant_id = h.applicant_id
), loans AS (SELECT DISTINCT applicant_id, loan_id, loan_amount FROM j)
SELECT x.applicant_id, x.loans, x.total_loan_amount,
       CASE w.r WHEN 3 THEN 'HIGH RISK' WHEN 2 THEN 'MEDIUM RISK' ELSE 'LOW RISK' END AS worst_risk_level
FROM (SELECT applicant_id, CAST(count(DISTINCT loan_id) AS BIGINT) AS loans, sum(loan_amount) AS total_loan_amount
      FROM loans GROUP BY applicant_id) x
JOIN (SELECT applicant_id, max(r) AS r FROM j GROUP BY applicant_id) w ON x.applicant_id = w.applicant_id
