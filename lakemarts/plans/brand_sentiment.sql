WITH posts AS (SELECT *, row_number() OVER () AS rid FROM social_posts),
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
labelled AS (SELECT p.brand, CASE WHEN s.n > 0 AND s.total > 0.1 * s.n THEN 'POSITIVE'
            WHEN s.n > 0 AND s.total < -0.1 * s.n THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS sentiment FROM posts p LEFT JOIN s ON p.rid = s.rid)
SELECT brand, sentiment, CAST(count(*) AS BIGINT) AS count
FROM labelled WHERE brand IS NOT NULL
GROUP BY 1, 2
ORDER BY brand, sentiment
