SELECT 'medicines' AS table_name, 'healthcare/medicines' AS domain_folder, true AS present, CAST(count(*) AS BIGINT) AS rows FROM medicines
UNION ALL SELECT 'hospital_bills', 'healthcare/billing', true, count(*) FROM hospital_bills
UNION ALL SELECT 'insurance_claims', 'healthcare/billing', true, count(*) FROM insurance_claims
UNION ALL SELECT 'loan_applicants', 'banking/loans', true, count(*) FROM loan_applicants
UNION ALL SELECT 'loan_details', 'banking/loans', true, count(*) FROM loan_details
UNION ALL SELECT 'loan_history', 'banking/loans', true, count(*) FROM loan_history
UNION ALL SELECT 'social_posts', 'social/sentiment', true, count(*) FROM social_posts
