SELECT 'medicines' AS table_name, 'healthcare/medicines' AS domain_folder, CAST(count(*) AS BIGINT) AS records FROM medicines
UNION ALL SELECT 'hospital_bills', 'healthcare/billing', count(*) FROM hospital_bills
UNION ALL SELECT 'insurance_claims', 'healthcare/billing', count(*) FROM insurance_claims
UNION ALL SELECT 'loan_applicants', 'banking/loans', count(*) FROM loan_applicants
UNION ALL SELECT 'loan_details', 'banking/loans', count(*) FROM loan_details
UNION ALL SELECT 'loan_history', 'banking/loans', count(*) FROM loan_history
UNION ALL SELECT 'social_posts', 'social/sentiment', count(*) FROM social_posts
