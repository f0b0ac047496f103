SELECT 'healthcare/medicines' AS result, CAST(count(*) AS BIGINT) AS records FROM medicines
UNION ALL SELECT 'healthcare/billing', count(*) FROM hospital_bills b JOIN insurance_claims c ON b.bill_id = c.bill_id
UNION ALL SELECT 'banking', count(*) FROM loan_applicants a JOIN loan_details l ON a.applicant_id = l.applicant_id
          JOIN loan_history h ON a.applicant_id = h.applicant_id
UNION ALL SELECT 'social', count(*) FROM social_posts
