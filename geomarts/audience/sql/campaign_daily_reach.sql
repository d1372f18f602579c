-- Events, users and reach so far of each campaign and day.
-- uses: campaign_hits
SELECT DISTINCT campaign_id, date, count(*) OVER that_day AS events,
    count(DISTINCT user_id) OVER that_day AS users,
    count(DISTINCT user_id) OVER (PARTITION BY campaign_id ORDER BY date) AS reach
FROM campaign_hits
WINDOW that_day AS (PARTITION BY campaign_id, date)
