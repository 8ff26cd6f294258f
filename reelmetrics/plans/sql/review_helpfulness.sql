WITH titles AS (
    SELECT movie_id, title
    FROM (SELECT *, row_number() OVER () AS place FROM movies)
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY place) = 1
)
SELECT t.movie_id,
       any_value(t.title) AS title,
       count(r.review_id) AS review_count,
       coalesce(avg(r.helpful_votes), 0) AS avg_helpful_votes,
       coalesce(avg(CASE WHEN r.review_id IS NOT NULL THEN CAST(r.is_verified_viewer AS DOUBLE) END), 0) AS verified_share
FROM titles t LEFT JOIN (SELECT DISTINCT ON (review_id) * FROM reviews) r ON r.movie_id = t.movie_id
GROUP BY t.movie_id
