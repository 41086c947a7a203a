-- Escaped backslashes and whole surrogate pairs are put out of the way, so that the remaining halves are lone ones.
WITH marked AS (
    SELECT *, replace(regexp_replace(regexp_replace(
        replace(body, '\\', '\u005c'), '\\u([dD][89abAB]..)\\u([dD][c-fC-F]..)', chr(1) || '\1' || chr(1) || '\2', 'g'
    ), '\\u[dD][89a-fA-F][[:xdigit:]]{2}', chr(2), 'g'), chr(1), '\u') AS text
    FROM api_responses
)
SELECT
    * EXCLUDE (text),
    try_cast(replace(text, chr(2), '\ufffd') AS JSON) AS document,
    try_cast(replace(text, chr(2), '<lone half>') AS JSON) AS traced_document,
    http_status = 200 AND attempt <= 3 AS is_usable
FROM marked WHERE json_type(document) = 'OBJECT'
