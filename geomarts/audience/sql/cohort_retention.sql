-- The members of each city's weekly cohorts who are active in each later week.
-- uses: city_events, user_registrations
WITH member_weeks AS (
    SELECT user_id, city, date_trunc('week', reg_date)::DATE AS cohort_week,
        unnest(generate_series(0, ((SELECT max(date) FROM city_events) - cohort_week) // 7))::INT
            AS week_no
    FROM user_registrations
)
SELECT city, cohort_week, week_no, count(*) AS cohort_users, count(actor) AS active_users,
    count(actor) / count(*) AS retention
FROM member_weeks
LEFT JOIN (SELECT DISTINCT actor, date_trunc('week', date)::DATE AS week FROM city_events)
    ON actor = user_id AND week = cohort_week + 7 * week_no
GROUP BY ALL
