-- uses: numbered_events
SELECT * EXCLUDE (delivered) FROM numbered_events
