-- Each distinct lower-cased run of letters in the text of each current review.
SELECT DISTINCT insert_seq, parent_asin, rating,
       -- DuckDB lower-cases letter by letter; Unicode treats these two cases specially.
       lower(regexp_replace(replace(word, 'İ', 'i' || chr(775)), '(.)Σ$', '\1ς')) AS term
FROM current_reviews,
     unnest(regexp_extract_all(regexp_replace(text, '<br />', ' ', 'gi'), '\p{L}+')) AS words(word)
