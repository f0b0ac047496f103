SELECT applicant_id, applicant_name, income, credit_score, state, employment_type, created_at
FROM loan_applicants
