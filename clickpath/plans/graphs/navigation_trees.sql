-- uses: time_on_page
WITH RECURSIVE parents AS (
    SELECT v.user_id, v.ga_session_id, v.visit_num, max(earlier.visit_num) AS parent_visit_num
    FROM time_on_page AS v
    LEFT JOIN time_on_page AS earlier
        ON earlier.user_id = v.user_id AND earlier.ga_session_id = v.ga_session_id
        AND earlier.page_location = v.page_referrer AND earlier.visit_num < v.visit_num
    GROUP BY ALL
),
trees AS (
    SELECT *, visit_num AS root_visit_num, CAST(0 AS BIGINT) AS depth FROM parents WHERE parent_visit_num IS NULL
    UNION ALL
    SELECT child.*, trees.root_visit_num, trees.depth + 1
    FROM trees
    JOIN parents AS child
        ON child.user_id = trees.user_id AND child.ga_session_id = trees.ga_session_id
        AND child.parent_visit_num = trees.visit_num
)
SELECT * FROM trees
