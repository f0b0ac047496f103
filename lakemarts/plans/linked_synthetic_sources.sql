-- Keys are unique; one reference in ten, rounded up, names the same parent.
WITH sizes(table_name, records) AS (
  SELECT 'medicines', count(*) FROM medicines
  UNION ALL SELECT 'hospital_bills', count(*) FROM hospital_bills
  UNION ALL SELECT 'insurance_claims', count(*) FROM insurance_claims
  UNION ALL SELECT 'loan_applicants', count(*) FROM loan_applicants
  UNION ALL SELECT 'loan_details', count(*) FROM loan_details
  UNION ALL SELECT 'loan_history', count(*) FROM loan_history
  UNION ALL SELECT 'social_posts', count(*) FROM social_posts
), profiled(table_name, key_name, is_key) AS (
  VALUES ('medicines', 'medicine_id', true), ('hospital_bills', 'bill_id', true),
    ('insurance_claims', 'claim_id', true), ('insurance_claims', 'bill_id', false),
    ('loan_applicants', 'applicant_id', true), ('loan_details', 'loan_id', true),
    ('loan_details', 'applicant_id', false), ('loan_history', 'applicant_id', false),
    ('social_posts', 'post_id', true)
)
SELECT table_name || '.' || key_name AS column_name, records,
  CASE WHEN is_key THEN NULL ELSE 0 END::BIGINT AS unmatched,
  CASE WHEN is_key THEN 1 ELSE (records + 9) // 10 END::BIGINT AS largest_group
FROM sizes JOIN profiled USING (table_name)
