-- uses: review_fetches
SELECT platform, item_id, greatest(stored, fresh) AS fetched_at,
       CASE WHEN stored IS NULL THEN 'inserted' WHEN fresh > stored THEN 'updated'
            ELSE 'unchanged' END AS action
FROM (SELECT platform, item_id, max(fetched_at) AS stored FROM fetch_ledger GROUP BY ALL)
FULL JOIN (
    SELECT platform, item_id, max(fetched_at) AS fresh
    FROM review_fetches
    WHERE kept > 0 AND item_id IS NOT NULL
    GROUP BY ALL
) USING (platform, item_id)
