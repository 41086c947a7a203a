SELECT DISTINCT md5(skill_name) AS skill_sk, skill_name, skill_category
FROM skill_lookup WHERE trim(skill_name, ' ') <> ''
