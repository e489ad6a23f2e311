-- reads: ga4_intraday
-- uses: typed_events
SELECT * EXCLUDE (delivered) FROM typed_events
