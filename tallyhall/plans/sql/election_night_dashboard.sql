WITH placed AS (
    SELECT doc ->> 'city_code' AS city_code, candidate_id, sent_minute,
        coalesce(candidate_name, candidate_id) AS candidate_name,
        coalesce(party, candidate_id) AS party,
        coalesce(political_block, 'autre') AS block
    FROM valid_messages JOIN last_candidates ON candidate_id = (doc ->> 'candidate_id')
    WHERE (doc ->> 'city_code') <> ''
),
scores AS (SELECT candidate_id, candidate_name, count(*) AS votes FROM placed GROUP BY ALL),
cities AS (
    SELECT city_code, coalesce(nom, city_code) AS commune, votes,
        row_number() OVER (ORDER BY votes DESC, city_code) AS place
    FROM (SELECT city_code, count(*) AS votes FROM placed GROUP BY ALL) LEFT JOIN last_communes USING (city_code)
),
blocks AS (
    SELECT doc ->> 'department_code' AS department_code,
        if((doc ->> 'candidate_block') = '', 'autre', doc ->> 'candidate_block') AS block,
        count(*) AS votes
    FROM valid_messages
    WHERE department_code <> '' AND block IS NOT NULL
    GROUP BY ALL
),
counted (panel, item, label, votes) AS (
    SELECT 'total', 'all', NULL, count(*) FROM placed
    UNION ALL SELECT 'candidate', * FROM scores
    UNION ALL SELECT 'party', party, NULL, count(*) FROM placed GROUP BY party
    UNION ALL SELECT 'block', block, NULL, count(*) FROM placed GROUP BY block
    UNION ALL SELECT 'minute', sent_minute::VARCHAR, NULL, count(*)
        FROM placed WHERE sent_minute BETWEEN 1 AND 9999999999999 GROUP BY sent_minute
    UNION ALL SELECT 'commune', city_code, commune, votes FROM cities WHERE place <= 10
    UNION ALL SELECT 'map', * FROM blocks
        QUALIFY row_number() OVER (PARTITION BY department_code ORDER BY votes DESC, block) = 1
    UNION ALL SELECT 'map_fallback', city_code, commune, votes FROM cities WHERE place <= 15 AND NOT EXISTS (FROM blocks)
    UNION ALL SELECT 'rejected', error_reason, NULL, count(*)
        FROM classified_messages WHERE error_reason IS NOT NULL GROUP BY error_reason
    UNION ALL SELECT 'header', 'valid', NULL, count(*) FROM valid_messages
    UNION ALL SELECT 'header', 'rejected', NULL, count(error_reason) FROM classified_messages
    UNION ALL (SELECT 'header', 'top_candidate', candidate_name, votes FROM scores ORDER BY votes DESC, candidate_id LIMIT 1)
)
SELECT * FROM (
    SELECT *, NULL::DOUBLE AS rate FROM counted
    UNION ALL SELECT 'header', 'rejection_rate', NULL, NULL, count(error_reason) / count(*) FROM classified_messages
)
WHERE EXISTS (FROM placed)
