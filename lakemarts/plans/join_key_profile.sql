WITH v AS (
  SELECT 'medicines.medicine_id' AS column_name, medicine_id AS v, NULL::BIGINT AS parent FROM medicines
  UNION ALL SELECT 'hospital_bills.bill_id', bill_id, NULL FROM hospital_bills
  UNION ALL SELECT 'insurance_claims.claim_id', claim_id, NULL FROM insurance_claims
  UNION ALL SELECT 'insurance_claims.bill_id', bill_id, 1 FROM insurance_claims
  UNION ALL SELECT 'loan_applicants.applicant_id', applicant_id, NULL FROM loan_applicants
  UNION ALL SELECT 'loan_details.loan_id', loan_id, NULL FROM loan_details
  UNION ALL SELECT 'loan_details.applicant_id', applicant_id, 2 FROM loan_details
  UNION ALL SELECT 'loan_history.applicant_id', applicant_id, 2 FROM loan_history
  UNION ALL SELECT 'social_posts.post_id', post_id, NULL FROM social_posts
), g AS (
  SELECT column_name, v, any_value(parent) AS parent, count(*) AS n FROM v GROUP BY column_name, v
)
SELECT column_name,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(CASE WHEN v IS NULL THEN n END), 0) AS BIGINT) AS null_keys,
       CAST(count(v) AS BIGINT) AS distinct_keys,
       CAST(count(CASE WHEN v IS NOT NULL AND n > 1 THEN 1 END) AS BIGINT) AS repeated_keys,
       CAST(CASE WHEN max(parent) = 1 THEN count(CASE WHEN v IS NOT NULL AND v NOT IN (SELECT bill_id FROM hospital_bills WHERE bill_id IS NOT NULL) THEN 1 END)
                 WHEN max(parent) = 2 THEN count(CASE WHEN v IS NOT NULL AND v NOT IN (SELECT applicant_id FROM loan_applicants WHERE applicant_id IS NOT NULL) THEN 1 END)
            END AS BIGINT) AS unmatched
FROM g GROUP BY column_name
