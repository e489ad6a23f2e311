-- Every URL among the parameters, with its variant and cleaned form.
WITH found AS (
    SELECT DISTINCT
        unnest([p.value.string_value FOR p IN event_params IF p.key IN ('page_location', 'page_referrer')]) AS url
    FROM export_rows
)
SELECT
    url,
    if(contains(url, '/products/'), nullif(regexp_extract(url, 'variant=([0-9]+)', 1), ''), NULL) AS variant_id,
    concat(regexp_extract(url, '^[^?#]*'), '?variant_id = ' || variant_id) AS clean_url
FROM found
WHERE url IS NOT NULL
