SELECT a.applicant_id, a.applicant_name, a.income, a.credit_score, a.state, a.employment_type,
       a.created_at, l.loan_id, l.loan_amount, l.loan_purpose, l.tenure_months, l.bank,
       l.applied_on, h.previous_defaults, h.missed_payments, h.reported_on
FROM loan_applicants a JOIN loan_details l ON a.applicant_id = l.applicant_id JOIN loan_history h ON a.applicant_id = h.applicant_id
