WITH RECURSIVE chains (member, boss, next_boss, path) AS (
    SELECT id, id, managerid, [id] FROM latest_user
    UNION ALL
    SELECT member, id, managerid, list_append(path, id) FROM chains JOIN latest_user ON id = next_boss
    WHERE NOT list_contains(path, id)
), tops AS (
    SELECT member AS user_id, boss AS top_user_id, (len(path) - 1)::INTEGER AS depth
    FROM chains ANTI JOIN latest_user ON id = next_boss
), teams AS (
    SELECT boss AS user_id, count(DISTINCT member) AS team_size, count(id) FILTER (member = boss) AS own_leads,
        count(id) AS team_leads
    FROM chains LEFT JOIN latest_lead ON ownerid = member AND isdeleted IS NOT TRUE GROUP BY boss
)
SELECT user_id, top_user_id, depth, team_size, own_leads, team_leads FROM teams LEFT JOIN tops USING (user_id)
