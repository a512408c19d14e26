-- Message length before trimming and a sentiment label per review row.
SELECT review_id, CAST(length(review_comment_message) AS INTEGER) AS review_message_length,
       CASE WHEN review_score > 0 AND review_score <= 2 THEN 'negative'
            WHEN review_score > 2 AND review_score <= 3 THEN 'neutral'
            WHEN review_score > 3 AND review_score <= 5 THEN 'positive' END AS review_sentiment
FROM order_reviews
