SELECT l.loan_id, l.applicant_id,
       CASE WHEN l.applicant_id IS NULL
              OR NOT EXISTS (SELECT 1 FROM loan_applicants a WHERE a.applicant_id = l.applicant_id)
            THEN 'NO_APPLICANT' ELSE 'NO_HISTORY' END AS reason
FROM loan_details l
WHERE l.applicant_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM loan_applicants a WHERE a.applicant_id = l.applicant_id)
   OR NOT EXISTS (SELECT 1 FROM loan_history h WHERE h.applicant_id = l.applicant_id)
