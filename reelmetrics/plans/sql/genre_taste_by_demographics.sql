WITH accounts AS (
    SELECT user_id, age, gender, country
    FROM (SELECT *, row_number() OVER () AS place FROM users)
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY place) = 1
), titles AS (
    SELECT movie_id, upper(trim(genre_primary)) AS genre
    FROM (SELECT *, row_number() OVER () AS place FROM movies)
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY place) = 1
), sessions AS (
    SELECT DISTINCT session_id, user_id, movie_id FROM watch_history
), told AS (
    SELECT unnest([
               {'dimension': 'age', 'group_value': CASE WHEN age BETWEEN 13 AND 100 THEN CAST(CAST(floor(age / 10) * 10 AS INTEGER) AS VARCHAR) END},
               {'dimension': 'gender', 'group_value': upper(trim(gender))},
               {'dimension': 'country', 'group_value': upper(trim(country))}
           ], recursive := true),
           genre
    FROM sessions JOIN accounts USING (user_id) JOIN titles USING (movie_id)
    WHERE genre IS NOT NULL
), counted AS (
    SELECT dimension, group_value, genre, count(*) AS sessions FROM told WHERE group_value IS NOT NULL GROUP BY ALL
)
SELECT *,
       sessions / sum(sessions) OVER (PARTITION BY dimension, group_value) AS genre_share,
       sessions / sum(sessions) OVER (PARTITION BY dimension, group_value)
           / (sum(sessions) OVER (PARTITION BY dimension, genre) / sum(sessions) OVER (PARTITION BY dimension)) AS lift
FROM counted
