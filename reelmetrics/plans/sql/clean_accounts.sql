-- Accounts with gaps filled, one row per email address, without spending outliers.
WITH numbered AS (
    SELECT *, row_number() OVER () AS position, CASE WHEN age BETWEEN 13 AND 100 THEN age END AS valid_age,
           lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key
    FROM users
),
figures AS (
    SELECT quantile_cont(valid_age, 0.5) AS median_age,
           quantile_cont(monthly_spend, 0.25) FILTER (WHERE NOT isnan(monthly_spend)) AS p25,
           quantile_cont(monthly_spend, 0.75) FILTER (WHERE NOT isnan(monthly_spend)) AS p75
    FROM numbered
),
first_rows AS (
    SELECT * FROM numbered WHERE email_key <> ''
    QUALIFY row_number() OVER (PARTITION BY email_key ORDER BY position) = 1
)
SELECT email_key, user_id, coalesce(valid_age, median_age) AS age, coalesce(gender, 'Unknown') AS gender,
       coalesce(subscription_plan, 'unknown') AS subscription_plan, monthly_spend
FROM first_rows CROSS JOIN figures
WHERE monthly_spend BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25) AND NOT isnan(monthly_spend)
