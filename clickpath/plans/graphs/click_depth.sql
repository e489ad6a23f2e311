-- uses: time_on_page, page_transitions
WITH RECURSIVE routes (page_location, depth, via_page) USING KEY (page_location) AS (
    SELECT DISTINCT page_location, 0, CAST(NULL AS VARCHAR) FROM time_on_page WHERE page_type = 'home'
    UNION ALL
    SELECT to_page, min(depth) + 1, min(from_page)
    FROM routes
    JOIN page_transitions ON from_page = page_location
    WHERE to_page NOT IN (SELECT page_location FROM recurring.routes)
    GROUP BY to_page
)
SELECT * FROM (SELECT DISTINCT page_location FROM time_on_page) LEFT JOIN routes USING (page_location)
