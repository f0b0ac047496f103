WITH checks AS (
  SELECT 'medicines' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE medicine_id IS NULL) AS failed FROM medicines
  UNION ALL SELECT 'medicines', 'repeated_row', (SELECT count(*) FROM medicines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM medicines))
  UNION ALL
  SELECT 'hospital_bills' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE bill_id IS NULL) AS failed FROM hospital_bills
  UNION ALL SELECT 'hospital_bills', 'repeated_row', (SELECT count(*) FROM hospital_bills) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hospital_bills))
  UNION ALL
  SELECT 'insurance_claims' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE claim_id IS NULL) AS failed FROM insurance_claims
  UNION ALL SELECT 'insurance_claims', 'repeated_row', (SELECT count(*) FROM insurance_claims) - (SELECT count(*) FROM (SELECT DISTINCT * FROM insurance_claims))
  UNION ALL
  SELECT 'loan_applicants' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE applicant_id IS NULL) AS failed FROM loan_applicants
  UNION ALL SELECT 'loan_applicants', 'repeated_row', (SELECT count(*) FROM loan_applicants) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_applicants))
  UNION ALL
  SELECT 'loan_details' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE loan_id IS NULL) AS failed FROM loan_details
  UNION ALL SELECT 'loan_details', 'repeated_row', (SELECT count(*) FROM loan_details) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_details))
  UNION ALL
  SELECT 'loan_history' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE applicant_id IS NULL) AS failed FROM loan_history
  UNION ALL SELECT 'loan_history', 'repeated_row', (SELECT count(*) FROM loan_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_history))
  UNION ALL
  SELECT 'social_posts' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE post_id IS NULL) AS failed FROM social_posts
  UNION ALL SELECT 'social_posts', 'repeated_row', (SELECT count(*) FROM social_posts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM social_posts))
  UNION ALL SELECT 'insurance_claims', 'null_reference', count(*) FILTER (WHERE bill_id IS NULL) FROM insurance_claims
  UNION ALL SELECT 'insurance_claims', 'missing_parent', count(*) FILTER (WHERE bill_id IS NOT NULL AND bill_id NOT IN (SELECT bill_id FROM hospital_bills WHERE bill_id IS NOT NULL)) FROM insurance_claims
  UNION ALL SELECT 'loan_details', 'null_reference', count(*) FILTER (WHERE applicant_id IS NULL) FROM loan_details
  UNION ALL SELECT 'loan_details', 'missing_parent', count(*) FILTER (WHERE applicant_id IS NOT NULL AND applicant_id NOT IN (SELECT applicant_id FROM loan_applicants WHERE applicant_id IS NOT NULL)) FROM loan_details
  UNION ALL SELECT 'loan_history', 'null_reference', count(*) FILTER (WHERE applicant_id IS NULL) FROM loan_history
  UNION ALL SELECT 'loan_history', 'missing_parent', count(*) FILTER (WHERE applicant_id IS NOT NULL AND applicant_id NOT IN (SELECT applicant_id FROM loan_applicants WHERE applicant_id IS NOT NULL)) FROM loan_history
)
SELECT table_name, check_name, CAST(failed AS BIGINT) AS failed FROM checks
