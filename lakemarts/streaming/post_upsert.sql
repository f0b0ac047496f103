WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) AS k FROM social_posts
)
SELECT post_id, brand, platform, city, user_name, post_text, posted_at, ingested_at, annotated_sentiment
FROM latest WHERE k = 1
