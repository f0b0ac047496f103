SELECT DISTINCT c.claim_id, c.bill_id, c.claimed_amount, c.received_at,
       CASE WHEN c.bill_id IS NULL THEN 'NULL_BILL_ID' ELSE 'UNKNOWN_BILL' END AS reason
FROM insurance_claims c
WHERE c.bill_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM hospital_bills b WHERE b.bill_id = c.bill_id)
