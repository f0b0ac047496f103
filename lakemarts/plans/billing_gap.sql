SELECT b.bill_id, c.claim_id, b.bill_amount, c.claimed_amount,
       round(b.bill_amount - c.claimed_amount, 2) AS difference
FROM hospital_bills b JOIN insurance_claims c ON b.bill_id = c.bill_id
