WITH known AS (
  SELECT l.loan_id, l.applicant_id, l.applied_on, a.credit_score, h.reported_on, h.previous_defaults,
         row_number() OVER (PARTITION BY l.loan_id
                            ORDER BY h.reported_on DESC NULLS LAST, h.previous_defaults DESC NULLS LAST) AS place
  FROM loan_details l
  JOIN loan_applicants a USING (applicant_id)
  LEFT JOIN loan_history h ON h.applicant_id = l.applicant_id AND h.reported_on <= l.applied_on
)
SELECT loan_id, applicant_id, applied_on, credit_score, reported_on, previous_defaults,
       CASE WHEN credit_score < 600 OR previous_defaults > 1 THEN 'HIGH RISK'
            WHEN credit_score < 700 OR previous_defaults = 1 THEN 'MEDIUM RISK'
            ELSE 'LOW RISK' END AS risk_level
FROM known WHERE place = 1
