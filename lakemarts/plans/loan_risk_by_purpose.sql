SELECT l.loan_purpose, CASE WHEN credit_score < 600 OR previous_defaults > 1 THEN 'HIGH RISK' WHEN credit_score < 700 OR previous_defaults = 1 THEN 'MEDIUM RISK' ELSE 'LOW RISK' END AS risk_level,
       CAST(count(*) AS BIGINT) AS rows, sum(l.loan_amount) AS amount
FROM loan_applicants a JOIN loan_details l ON a.applicant_id = l.applicant_id JOIN loan_history h ON a.applicant_id = h.applicant_id
GROUP BY 1, 2
