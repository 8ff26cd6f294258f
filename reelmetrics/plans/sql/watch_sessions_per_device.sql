WITH titles AS (
    SELECT movie_id, duration_minutes
    FROM (SELECT *, row_number() OVER () AS place FROM movies)
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY place) = 1
), sessions AS (
    SELECT DISTINCT ON (session_id) *,
           lower(regexp_replace(trim(device_type), '\s+', ' ', 'g')) AS device,
           CASE WHEN NOT isnan(watch_duration_minutes) THEN watch_duration_minutes END AS minutes_watched
    FROM watch_history
    WHERE user_id IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
)
SELECT device,
       count(*) AS sessions,
       coalesce(sum(minutes_watched), 0) AS minutes,
       avg(CASE WHEN minutes_watched >= 0.9 * duration_minutes THEN 1.0 ELSE 0.0 END) AS completion_rate
FROM sessions JOIN titles USING (movie_id)
GROUP BY device
