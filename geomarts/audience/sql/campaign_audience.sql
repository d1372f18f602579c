-- The users last seen inside each running campaign.
-- uses: last_position, home_city, campaign_circles
SELECT campaign_id, user_id, 2 * 6371 * asin(sqrt(
        pow(sin(radians(c.lat - p.lat) / 2), 2)
        + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - p.lon) / 2), 2)
    )) AS km,
    h.home_city <> p.city AS is_visitor
FROM last_position p LEFT JOIN home_city h USING (user_id), campaign_circles c
WHERE (SELECT max(date) FROM geo_events) BETWEEN start_date AND end_date AND km <= radius_km
