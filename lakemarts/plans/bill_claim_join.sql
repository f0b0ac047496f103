SELECT b.bill_id, b.patient_name, b.treatment, b.department, b.hospital, b.insurer,
       b.bill_amount, b.bill_date, c.claim_id, c.insurer AS claim_insurer, c.claimed_amount,
       c.claim_status, c.submitted_at, c.received_at
FROM hospital_bills b JOIN insurance_claims c ON b.bill_id = c.bill_id
