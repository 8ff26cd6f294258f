WITH searches AS (
    SELECT DISTINCT ON (search_id)
           lower(regexp_replace(regexp_replace(search_query, '[\s\v\x{85}\p{Z}]+', ' ', 'g'), '^ | $', '', 'g')) AS query_key
    FROM search_logs
), counted AS (
    SELECT query_key, count(*) AS searches FROM searches WHERE query_key != '' GROUP BY query_key
)
SELECT t.query_key AS typed,
       row_number() OVER (PARTITION BY t.query_key ORDER BY s.searches DESC, s.query_key) AS rank,
       s.query_key AS suggestion,
       s.searches
FROM counted t JOIN counted s ON starts_with(s.query_key, t.query_key) AND s.query_key != t.query_key
QUALIFY rank <= 10
