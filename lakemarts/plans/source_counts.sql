SELECT 'medicines' AS table_name, CAST(count(*) AS BIGINT) AS records FROM medicines
UNION ALL SELECT 'hospital_bills', count(*) FROM hospital_bills
UNION ALL SELECT 'insurance_claims', count(*) FROM insurance_claims
UNION ALL SELECT 'loan_applicants', count(*) FROM loan_applicants
UNION ALL SELECT 'loan_details', count(*) FROM loan_details
UNION ALL SELECT 'loan_history', count(*) FROM loan_history
UNION ALL SELECT 'social_posts', count(*) FROM social_posts
