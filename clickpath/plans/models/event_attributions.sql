-- Every event under each of the four attributions.
-- uses: numbered_events
SELECT
    user_id, event_ts, event_counter,
    unnest([
        {basis: 'event_params',
            source: list_max([t.text FOR t IN delivered.texts IF t.key = 'source']),
            medium: list_max([t.text FOR t IN delivered.texts IF t.key = 'medium']),
            campaign: list_max([t.text FOR t IN delivered.texts IF t.key = 'campaign'])},
        {basis: 'first_touch', source: touch.source, medium: touch.medium, campaign: touch.name},
        {basis: 'collected', source: sent.manual_source, medium: sent.manual_medium, campaign: sent.manual_campaign_name},
        {basis: 'last_click', source: click.source, medium: click.medium, campaign: click.campaign_name}
    ], recursive := true)
FROM (
    SELECT
        *,
        delivered.traffic_source AS touch,
        delivered.collected_traffic_source AS sent,
        delivered.session_traffic_source_last_click.manual_campaign AS click
    FROM numbered_events
)
