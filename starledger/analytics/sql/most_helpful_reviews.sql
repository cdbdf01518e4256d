SELECT asin, if(rating >= 4, 'favourable', 'critical') AS side,
       (row_number() OVER (
           PARTITION BY asin, side
           ORDER BY helpful_vote DESC, timestamp DESC NULLS LAST, insert_seq DESC))::INT AS rank,
       user_id, parent_asin, rating, helpful_vote, title
FROM current_reviews
WHERE helpful_vote > 0
QUALIFY rank <= 3
