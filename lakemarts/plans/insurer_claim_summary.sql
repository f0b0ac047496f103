WITH c AS (
  SELECT claim_id, any_value(bill_id) AS bill_id, any_value(lower(trim(insurer))) AS insurer,
         any_value(claim_status) AS claim_status, any_value(claimed_amount) AS claimed_amount
  FROM insurance_claims GROUP BY claim_id
)
SELECT insurer, claim_status, CAST(count(*) AS BIGINT) AS claims,
       CAST(count(DISTINCT bill_id) AS BIGINT) AS bills, sum(claimed_amount) AS claimed_total
FROM c GROUP BY 1, 2
