-- uses: event_items
WITH RECURSIVE held AS (
    SELECT DISTINCT transaction_id, item_id
    FROM event_items
    WHERE event = 'purchase' AND transaction_id NOT IN ('', '(not set)') AND item_id NOT IN ('', '(not set)')
),
subsets AS (
    SELECT transaction_id, [item_id] AS members FROM held
    UNION ALL
    SELECT transaction_id, list_append(members, item_id)
    FROM subsets JOIN held USING (transaction_id)
    WHERE item_id > members[-1] AND len(members) < 3
),
counted AS (
    SELECT members, count(*) AS baskets, (SELECT count(DISTINCT transaction_id) FROM held) AS everything
    FROM subsets
    GROUP BY members
),
rules AS (
    SELECT *, unnest(members) AS consequent
    FROM counted
    WHERE len(members) > 1 AND baskets >= 2 AND 1000 * baskets >= 3 * everything
)
SELECT
    array_to_string(given.members, ',') AS antecedent,
    consequent,
    rules.baskets,
    rules.baskets / given.baskets AS confidence,
    confidence / (anyway.baskets / rules.everything) AS lift
FROM rules
JOIN counted AS given ON given.members = [m FOR m IN rules.members IF m <> consequent]
JOIN counted AS anyway ON anyway.members = [consequent]
