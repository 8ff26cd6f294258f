-- Rows repeating an earlier row in every column of the recommendation log.
WITH g AS (SELECT count(*) AS k FROM recommendation_logs GROUP BY recommendation_id, user_id, movie_id, recommendation_date, recommendation_type, recommendation_score, was_clicked, position_in_list, device_type, time_of_day, algorithm_version)
SELECT CAST(sum(k) AS BIGINT) AS total_rows, CAST(sum(k - 1) AS BIGINT) AS total_duplicates,
       100.0e0 * sum(k - 1) / sum(k) AS duplicate_pct, 100.0e0 * sum(k - 1) / sum(k) > 5 AS above_threshold
FROM g
