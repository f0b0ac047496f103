WITH e AS (
  SELECT l.loan_id, l.applicant_id, l.loan_amount, l.tenure_months, a.income,
         round_even(l.loan_amount / nullif(CAST(l.tenure_months AS DOUBLE), 0), 2) AS emi
  FROM loan_details l JOIN loan_applicants a ON l.applicant_id = a.applicant_id
)
SELECT loan_id, applicant_id, loan_amount, tenure_months, income, emi,
       round_even(emi * 12 / nullif(income, 0), 4) AS dti
FROM e
