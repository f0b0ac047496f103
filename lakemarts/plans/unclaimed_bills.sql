SELECT DISTINCT b.bill_id, b.patient_name, b.insurer, b.bill_amount, b.bill_date
FROM hospital_bills b
WHERE NOT EXISTS (SELECT 1 FROM insurance_claims c WHERE c.bill_id = b.bill_id)
