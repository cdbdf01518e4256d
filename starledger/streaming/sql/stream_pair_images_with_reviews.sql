SELECT i.insert_seq AS image_seq, r.insert_seq AS review_seq,
       i.asin, i.user_id, i.parent_asin, large_image_url, rating
FROM review_images i
LEFT JOIN reviews r
       ON i.asin = r.asin AND i.user_id = r.user_id AND i.parent_asin = r.parent_asin
      AND abs(epoch_us(i.ingest_ts) - epoch_us(r.ingest_ts)) <= 3600e6
