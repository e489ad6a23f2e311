-- reads: ga4_intraday
-- uses: time_on_page
SELECT * EXCLUDE (page_type, variant_id, page_referrer) FROM time_on_page
