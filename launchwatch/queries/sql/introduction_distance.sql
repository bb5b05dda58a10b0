WITH RECURSIVE held AS ${seats},
reached (user_id, hops, contact_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id
    FROM held JOIN product_links USING (company_id) SEMI JOIN notifications USING (product_id)
    UNION ALL
    SELECT theirs.user_id, min(hops) + 1, min(contact_id)
    FROM reached JOIN held AS mine USING (user_id) JOIN held AS theirs ON theirs.company_id = mine.company_id
    WHERE theirs.user_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY theirs.user_id
)
SELECT DISTINCT user_id, hops, contact_id FROM held LEFT JOIN reached USING (user_id)
