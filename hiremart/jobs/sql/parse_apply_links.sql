WITH links AS (
    SELECT
        job_apply_link,
        count(*) AS sightings,
        replace(replace(job_apply_link, 'http://', ''), 'https://', '') AS address,
        replace(replace(replace(job_apply_link, 'android-app://', ''), 'http://', ''), 'https://', '') AS bare
    FROM job_sightings WHERE job_apply_link IS NOT NULL GROUP BY job_apply_link
)
SELECT
    job_apply_link,
    sightings,
    string_split_regex(bare, '[/?]')[1] AS url_host,
    CASE
        WHEN contains(address, '/') THEN string_split(address[strpos(address, '/') + 1:], '?')[1]
        WHEN contains(address, '?') THEN ''
    END AS url_path,
    nullif(string_split(string_split(job_apply_link, 'utm_source=')[2], '&')[1], '') AS utm_source,
    nullif(string_split(string_split(job_apply_link, 'id=')[2], '&')[1], '') AS id_parameter
FROM links
