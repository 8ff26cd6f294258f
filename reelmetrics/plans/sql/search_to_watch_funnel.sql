WITH searches AS (
    SELECT DISTINCT ON (search_id) *,
           lower(regexp_replace(regexp_replace(search_query, '[\s\v\x{85}\p{Z}]+', ' ', 'g'), '^ | $', '', 'g')) AS query_key
    FROM search_logs
), followed AS (
    SELECT *, EXISTS (
        SELECT 1 FROM watch_history w
        WHERE w.user_id = s.user_id AND w.movie_id = s.clicked_movie_id
          AND w.watch_date >= s.search_date AND w.watch_date < TIMESTAMP '2026-01-01'
    ) AS was_watched
    FROM searches s
)
SELECT query_key,
       count(*) AS searches,
       count(*) FILTER (results_returned = 0) AS no_results,
       count(clicked_movie_id) AS clicked,
       count(*) FILTER (was_watched) AS watched,
       count(*) FILTER (was_watched) / count(*) AS watch_rate
FROM followed
WHERE query_key != ''
GROUP BY query_key
