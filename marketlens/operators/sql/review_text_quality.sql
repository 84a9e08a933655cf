-- review_text_quality
-- reads: raw tables only
WITH r AS (
  SELECT review_score, CASE WHEN regexp_matches(review_comment_message, '[^ \t\r\n]') THEN review_comment_message END AS comment
  FROM order_reviews
), g AS (
  SELECT review_score, count(*) AS reviews, count(comment) AS comments, sum(length(comment))::HUGEINT AS letters,
         count(*) FILTER (regexp_matches(comment, '\p{Lu}') AND NOT regexp_matches(comment, '\p{Ll}')) AS shouted
  FROM r GROUP BY review_score
)
SELECT review_score::BIGINT AS review_score, reviews, comments,
       (CASE WHEN (reviews) = 0 THEN NULL ELSE ((2 * 10000 * (comments) + (reviews)) // (2 * (reviews)))::DOUBLE / 10000 END) AS comment_share,
       (CASE WHEN (comments) = 0 THEN NULL ELSE ((2 * 100 * (letters) + (comments)) // (2 * (comments)))::DOUBLE / 100 END) AS avg_comment_length,
       (CASE WHEN (comments) = 0 THEN NULL ELSE ((2 * 10000 * (shouted) + (comments)) // (2 * (comments)))::DOUBLE / 10000 END) AS shouted_share
FROM g
