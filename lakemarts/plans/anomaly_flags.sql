WITH posts AS (SELECT post_id, post_text, row_number() OVER () AS rid FROM social_posts),
lex AS (SELECT word, kind, CAST(weight AS DECIMAL(12,6)) AS weight FROM sentiment_lexicon),
w AS (SELECT rid, regexp_extract_all(lower(post_text), '[a-z]+') AS ws FROM posts),
pos AS (SELECT rid, ws, generate_subscripts(ws, 1) AS i FROM w),
tok AS (SELECT rid, ws[i] AS word, CASE WHEN i > 1 THEN ws[i - 1] END AS p1,
               CASE WHEN i > 2 THEN ws[i - 2] END AS p2 FROM pos),
contrib AS (
  SELECT t.rid,
         greatest(least(pl.weight * coalesce(it.weight, 1) * coalesce(n1.weight, n2.weight, 1), 1), -1) AS c
  FROM tok t
  JOIN lex pl ON pl.kind = 'polar' AND pl.word = t.word
  LEFT JOIN lex it ON it.kind = 'intensifier' AND it.word = t.p1
  LEFT JOIN lex n1 ON n1.kind = 'negator' AND n1.word = t.p1
  LEFT JOIN lex n2 ON n2.kind = 'negator' AND n2.word = t.p2
),
s AS (SELECT rid, sum(c) AS total, count(*) AS n FROM contrib GROUP BY rid),
j AS (
  SELECT l.loan_id, a.credit_score, h.missed_payments, a.income,
         round_even(l.loan_amount / nullif(CAST(l.tenure_months AS DOUBLE), 0), 2) AS emi
  FROM loan_applicants a JOIN loan_details l ON a.applicant_id = l.applicant_id
  JOIN loan_history h ON a.applicant_id = h.applicant_id
), d AS (SELECT *, round_even(emi * 12 / nullif(income, 0), 4) AS dti FROM j),
p AS (
  SELECT loan_id, (CASE WHEN credit_score < 550 THEN 3 WHEN credit_score < 650 THEN 2 WHEN credit_score < 750 THEN 1 ELSE 0 END)
         + (CASE WHEN dti > 0.5 THEN 3 WHEN dti > 0.35 THEN 2 ELSE 0 END)
         + (CASE WHEN missed_payments > 6 THEN 3 WHEN missed_payments > 2 THEN 2 ELSE 0 END) AS risk_points
  FROM d
),
u AS (
  SELECT 'HEALTHCARE' AS domain, medicine_id AS entity_id,
         CASE WHEN expiry_date < DATE '2024-01-01' THEN 'Expired'
              WHEN stock_quantity < 20 THEN 'Low Stock' ELSE 'In Stock' END AS status
  FROM medicines
  UNION ALL
  SELECT 'BANKING', loan_id,
         CASE WHEN risk_points >= 8 THEN 'HIGH' WHEN risk_points >= 4 THEN 'MEDIUM' ELSE 'LOW' END
  FROM p
  UNION ALL
  SELECT 'SOCIAL_MEDIA', posts.post_id, CASE WHEN s.n > 0 AND s.total > 0.1 * s.n THEN 'POSITIVE'
            WHEN s.n > 0 AND s.total < -0.1 * s.n THEN 'NEGATIVE' ELSE 'NEUTRAL' END
  FROM posts LEFT JOIN s ON posts.rid = s.rid
  UNION ALL
  SELECT 'HEALTHCARE_BILLING', c.claim_id,
         CASE WHEN c.claimed_amount / nullif(b.bill_amount, 0) < 0.56 THEN 'HIGH'
              WHEN c.claimed_amount / nullif(b.bill_amount, 0) < 0.75 THEN 'MEDIUM' ELSE 'NORMAL' END
  FROM hospital_bills b JOIN insurance_claims c ON b.bill_id = c.bill_id
),
f AS (
  SELECT domain, entity_id, status,
         CAST(CASE WHEN (domain = 'HEALTHCARE' AND status IN ('Expired', 'Low Stock'))
                     OR (domain = 'BANKING' AND status = 'HIGH')
                     OR (domain = 'SOCIAL_MEDIA' AND status = 'NEGATIVE')
                     OR (domain = 'HEALTHCARE_BILLING' AND status IN ('HIGH', 'MEDIUM'))
                   THEN 1 ELSE 0 END AS INTEGER) AS anomaly_flag
  FROM u
)
SELECT domain, entity_id, status, anomaly_flag FROM f
