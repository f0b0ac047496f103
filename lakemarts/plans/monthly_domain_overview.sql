WITH posts AS (
  SELECT post_id, arg_min(post_text, ingested_at) AS post_text, arg_min(posted_at, ingested_at) AS posted_at
  FROM (SELECT post_id, ingested_at, posted_at, coalesce(post_text, '') AS post_text FROM social_posts)
  GROUP BY post_id
),
lex AS (SELECT word, kind, CAST(weight AS DECIMAL(12,6)) AS weight FROM sentiment_lexicon),
w AS (SELECT post_id, regexp_extract_all(lower(post_text), '[a-z]+') AS ws FROM posts),
pos AS (SELECT post_id, ws, generate_subscripts(ws, 1) AS i FROM w),
tok AS (SELECT post_id, ws[i] AS word, CASE WHEN i > 1 THEN ws[i - 1] END AS p1,
               CASE WHEN i > 2 THEN ws[i - 2] END AS p2 FROM pos),
contrib AS (
  SELECT t.post_id,
         greatest(least(pl.weight * coalesce(it.weight, 1) * coalesce(n1.weight, n2.weight, 1), 1), -1) AS c
  FROM tok t
  JOIN lex pl ON pl.kind = 'polar' AND pl.word = t.word
  LEFT JOIN lex it ON it.kind = 'intensifier' AND it.word = t.p1
  LEFT JOIN lex n1 ON n1.kind = 'negator' AND n1.word = t.p1
  LEFT JOIN lex n2 ON n2.kind = 'negator' AND n2.word = t.p2
),
negative AS (SELECT post_id FROM contrib GROUP BY post_id HAVING sum(c) < -0.1 * count(*)),
figures AS (
  SELECT bill_date AS day, 1 AS bill, bill_amount AS billed, 0 AS claim, 0 AS claimed, 0 AS loan, 0 AS lent,
         0 AS post, 0 AS neg
  FROM (SELECT DISTINCT * FROM hospital_bills)
  UNION ALL
  SELECT submitted_at, 0, 0, 1, claimed_amount, 0, 0, 0, 0 FROM (SELECT DISTINCT * FROM insurance_claims)
  UNION ALL
  SELECT applied_on, 0, 0, 0, 0, 1, loan_amount, 0, 0 FROM loan_details
  UNION ALL
  SELECT posted_at, 0, 0, 0, 0, 0, 0, 1, CAST(post_id IN (SELECT post_id FROM negative) AS INT) FROM posts
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(sum(bill) AS BIGINT) AS bills, coalesce(sum(billed), 0) AS billed_amount,
       CAST(sum(claim) AS BIGINT) AS claims, coalesce(sum(claimed), 0) AS claimed_amount,
       CAST(sum(loan) AS BIGINT) AS loans, coalesce(sum(lent), 0) AS loan_amount,
       CAST(sum(post) AS BIGINT) AS posts, CAST(sum(neg) AS BIGINT) AS negative_posts
FROM figures GROUP BY ALL
