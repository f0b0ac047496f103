SELECT post_id, brand, platform, city, user_name, post_text, posted_at, ingested_at, annotated_sentiment
FROM social_posts
