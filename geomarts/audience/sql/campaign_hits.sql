-- Stage records inside the circle of a campaign that runs on their date.
-- uses: stage_records, campaign_circles
SELECT campaign_id, actor AS user_id, date, event_id, ts
FROM stage_records e JOIN campaign_circles c ON date BETWEEN start_date AND end_date
WHERE located AND actor IS NOT NULL
    AND 2 * 6371 * asin(sqrt(
        pow(sin(radians(c.lat - e.lat) / 2), 2)
        + cos(radians(e.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - e.lon) / 2), 2)
    )) <= radius_km
