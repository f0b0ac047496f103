WITH c AS (SELECT user_name, count(DISTINCT post_id) AS posts FROM social_posts GROUP BY user_name)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, user_name ASC NULLS LAST) AS INTEGER) AS rank,
       user_name, CAST(posts AS BIGINT) AS posts
FROM c
ORDER BY rank
LIMIT 10
