SELECT a.applicant_id, a.applicant_name, a.income, a.credit_score, l.loan_amount, l.loan_purpose,
       h.previous_defaults, CASE WHEN credit_score < 600 OR previous_defaults > 1 THEN 'HIGH RISK' WHEN credit_score < 700 OR previous_defaults = 1 THEN 'MEDIUM RISK' ELSE 'LOW RISK' END AS risk_level
FROM loan_applicants a JOIN loan_details l ON a.applicant_id = l.applicant_id JOIN loan_history h ON a.applicant_id = h.applicant_id
