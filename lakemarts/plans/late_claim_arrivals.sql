SELECT lower(trim(insurer)) AS insurer, CAST(date_trunc('month', submitted_at) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS late_claims,
       CAST(sum(CAST(claimed_amount AS DECIMAL(20, 4))) AS DOUBLE) AS held_back_amount
FROM (SELECT DISTINCT * FROM insurance_claims)
WHERE received_at > submitted_at + INTERVAL 2 DAY
GROUP BY ALL
