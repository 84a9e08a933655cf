-- review_response_time
-- reads: stg_order_reviews
SELECT date_trunc('month', (review_creation_date)::DATE)::DATE AS review_month, count(*) AS reviews,
       count(s) AS answered,
       (CASE WHEN (count(s) * 3600) = 0 THEN NULL ELSE (sign(sum(s)::HUGEINT) * sign(count(s) * 3600) * ((2 * 100 * abs(sum(s)::HUGEINT) + abs(count(s) * 3600)) // (2 * abs(count(s) * 3600))))::DOUBLE / 100 END) AS avg_answer_hours,
       count(*) FILTER (WHERE s > 30 * 86400) AS late_answers
FROM (SELECT review_creation_date,
             date_diff('second', review_creation_date, review_answer_timestamp) AS s
      FROM stg_order_reviews)
GROUP BY 1
