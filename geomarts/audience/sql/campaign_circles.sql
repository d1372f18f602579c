-- The campaigns with a located centre and a positive radius, open bounds filled in.
SELECT campaign_id, lat, lon, radius_km,
    coalesce(start_date, '-infinity') AS start_date, coalesce(end_date, 'infinity') AS end_date
FROM ad_campaigns
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND radius_km > 0 AND NOT isnan(radius_km)
