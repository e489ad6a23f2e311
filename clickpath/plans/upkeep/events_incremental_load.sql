-- uses: events_all
SELECT * FROM events_all
