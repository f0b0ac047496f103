WITH c AS (
  SELECT (SELECT count(*) FROM medicines) + (SELECT count(*) FROM hospital_bills) AS healthcare,
         (SELECT count(*) FROM loan_applicants) AS banking,
         (SELECT count(*) FROM social_posts) AS social
)
SELECT 'healthcare' AS domain, CAST(healthcare AS BIGINT) AS records FROM c
UNION ALL SELECT 'banking', banking FROM c
UNION ALL SELECT 'social', social FROM c
UNION ALL SELECT 'total', healthcare + banking + social FROM c
