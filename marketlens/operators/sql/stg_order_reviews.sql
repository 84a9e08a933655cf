-- stg_order_reviews
-- reads: raw tables only
SELECT review_id, order_id, review_score::BIGINT AS review_score,
       review_comment_title, review_comment_message,
       timezone('America/Sao_Paulo', review_creation_date) AS review_creation_date,
       timezone('America/Sao_Paulo', review_answer_timestamp) AS review_answer_timestamp
FROM order_reviews
