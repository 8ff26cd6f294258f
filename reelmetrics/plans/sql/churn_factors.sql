-- Churn rate of each group of accounts, and how it compares with all accounts that have the trait.
WITH numbered AS (SELECT *, row_number() OVER () AS position FROM users),
accounts AS (
    SELECT * FROM numbered WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY position) = 1
),
watched AS (SELECT user_id, count(DISTINCT session_id) AS n FROM watch_history GROUP BY user_id),
told AS (
    SELECT a.*, coalesce(w.n, 0) AS n FROM accounts a LEFT JOIN watched w USING (user_id)
),
traits AS (
    SELECT 'plan' AS factor, upper(regexp_replace(subscription_plan, '^\s+|\s+$', '', 'g')) AS group_value, is_active FROM told
    UNION ALL SELECT 'gender', upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')), is_active FROM told
    UNION ALL SELECT 'country', upper(regexp_replace(country, '^\s+|\s+$', '', 'g')), is_active FROM told
    UNION ALL SELECT 'device', upper(regexp_replace(primary_device, '^\s+|\s+$', '', 'g')), is_active FROM told
    UNION ALL SELECT 'age', CASE WHEN age BETWEEN 13 AND 100 THEN CAST(CAST(floor(age / 10) * 10 AS INTEGER) AS VARCHAR) END, is_active FROM told
    UNION ALL SELECT 'sessions', CASE WHEN n = 0 THEN '0' WHEN n < 10 THEN '1-9' WHEN n < 100 THEN '10-99' ELSE '100+' END, is_active FROM told
),
usual AS (
    SELECT factor, avg(CASE WHEN is_active THEN 0 ELSE 1 END) AS rate FROM traits WHERE group_value <> '' GROUP BY factor
)
SELECT factor, group_value, count(*) AS accounts, count(*) FILTER (WHERE NOT is_active) AS churned,
       count(*) FILTER (WHERE NOT is_active) / count(*) AS churn_rate,
       count(*) FILTER (WHERE NOT is_active) / count(*) / nullif(any_value(rate), 0) AS lift
FROM traits JOIN usual USING (factor)
WHERE group_value <> ''
GROUP BY factor, group_value
