WITH bills AS (
  SELECT DISTINCT bill_id, year(bill_date) * 12 + month(bill_date) - 1 AS m FROM hospital_bills WHERE bill_date <= DATE '2024-12-31'
),
claims AS (
  SELECT DISTINCT ON (claim_id) claim_id, bill_id, CAST(claimed_amount AS DECIMAL(20,4)) AS amount,
         DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS received
  FROM insurance_claims
),
came AS (
  SELECT m, greatest(year(received) * 12 + month(received) - 1 - m, 0) AS lag, amount
  FROM claims JOIN bills USING (bill_id) WHERE received <= DATE '2024-12-31'
),
months AS (SELECT DISTINCT m, 2024 * 12 + 11 - m AS age FROM bills),
grid AS (
  SELECT m, age, j, CAST(coalesce((SELECT sum(amount) FROM came WHERE came.m = months.m AND lag <= j), 0) AS DOUBLE) AS c
  FROM months, (SELECT unnest(range(0, 600)) AS j) WHERE j <= age
),
growth AS (
  SELECT a.j, coalesce(sum(b.c) / nullif(sum(a.c), 0), 1) AS g FROM grid a JOIN grid b ON a.m = b.m AND b.j = a.j + 1 GROUP BY a.j
),
result AS (
  SELECT m, c, c * coalesce((SELECT product(g) FROM growth WHERE growth.j >= grid.age), 1) AS expected FROM grid WHERE j = age
)
SELECT make_date(m // 12, m % 12 + 1, 1) AS bill_month, round(c, 2) AS claimed_to_date,
       round(expected, 2) AS expected_total, round(expected - c, 2) AS still_to_come
FROM result
