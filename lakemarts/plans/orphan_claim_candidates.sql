WITH bills AS (SELECT DISTINCT ON (bill_id) bill_id, bill_date, bill_amount FROM hospital_bills),
orphans AS (
  SELECT DISTINCT ON (claim_id) claim_id, claimed_amount,
         DATE '1970-01-01' + CAST(floor(epoch_us(submitted_at) / 86400000000) AS INTEGER) AS filed
  FROM insurance_claims c WHERE NOT EXISTS (SELECT 1 FROM hospital_bills b WHERE b.bill_id = c.bill_id)
),
ranked AS (
  SELECT claim_id, bill_id, bill_date, bill_amount,
         row_number() OVER (PARTITION BY claim_id ORDER BY bill_amount, bill_date DESC, bill_id) AS place
  FROM orphans JOIN bills ON bill_date BETWEEN filed - 30 AND filed AND bill_amount >= claimed_amount
)
SELECT claim_id, CAST(place AS INTEGER) AS place, bill_id, bill_date, bill_amount FROM ranked WHERE place <= 3
