-- uses: timed_visits
SELECT * EXCLUDE (opening, event_names) FROM timed_visits
