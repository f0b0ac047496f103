SELECT table_name, CAST(rows_in AS BIGINT) AS rows_in, CAST(rows_out AS BIGINT) AS rows_out FROM (
  SELECT 'medicines' AS table_name, (SELECT count(*) FROM medicines) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM medicines)) AS rows_out
  UNION ALL
  SELECT 'hospital_bills' AS table_name, (SELECT count(*) FROM hospital_bills) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM hospital_bills)) AS rows_out
  UNION ALL
  SELECT 'insurance_claims' AS table_name, (SELECT count(*) FROM insurance_claims) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM insurance_claims)) AS rows_out
  UNION ALL
  SELECT 'loan_applicants' AS table_name, (SELECT count(*) FROM loan_applicants) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_applicants)) AS rows_out
  UNION ALL
  SELECT 'loan_details' AS table_name, (SELECT count(*) FROM loan_details) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_details)) AS rows_out
  UNION ALL
  SELECT 'loan_history' AS table_name, (SELECT count(*) FROM loan_history) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_history)) AS rows_out
  UNION ALL SELECT 'social_posts', (SELECT count(*) FROM social_posts), (SELECT count(DISTINCT post_id) FROM social_posts)
)
