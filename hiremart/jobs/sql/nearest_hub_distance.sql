WITH points AS (
    SELECT DISTINCT job_uid, job_latitude, job_longitude FROM restated_sightings
    WHERE abs(job_latitude) <= 90 AND abs(job_longitude) <= 180
)
SELECT *, distance_mi * 1.60934 AS distance_km
FROM points, LATERAL (
    SELECT hub_id, 2 * 3961 * asin(sqrt(least(1,
        sin(radians(latitude - job_latitude) / 2) ^ 2
        + cos(radians(job_latitude)) * cos(radians(latitude)) * sin(radians(longitude - job_longitude) / 2) ^ 2
    ))) AS distance_mi
    FROM metro_hubs WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    ORDER BY distance_mi, hub_id LIMIT 1
)
