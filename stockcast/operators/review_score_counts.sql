-- Review rows per score and their share.
SELECT review_score, count(*) AS reviews, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM order_reviews WHERE review_score IS NOT NULL GROUP BY review_score
