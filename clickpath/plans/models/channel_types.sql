-- The channel type of every pair of source and medium that occurs.
-- uses: event_attributions
SELECT
    source,
    medium,
    -- The tags of paid traffic, then those of the shop's own outreach.
    CASE
        WHEN medium = 'cpc' AND source IN ('google', 'facebook') THEN 'paid'
        WHEN lower(medium) IN ('nbsearch', 'paid', 'psocial') THEN 'paid'
        WHEN contains(lower(concat(source, ' ', medium)), 'limechat') THEN 'Internal channel'
        WHEN lower(medium) IN ('influencer', 'zalo', 'whatsapp_campaign') THEN 'Internal channel'
        ELSE 'organic'
    END AS session_type
FROM (SELECT DISTINCT source, medium FROM event_attributions)
