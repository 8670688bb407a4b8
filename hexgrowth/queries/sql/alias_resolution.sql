WITH RECURSIVE pointers AS (SELECT gnaf_pid, min(principal_pid) AS target FROM address_aliases GROUP BY gnaf_pid),
principals AS (
    SELECT gnaf_pid AS target, gid, hex_pid
    FROM address_principals LEFT JOIN finest_cells USING (longitude, latitude)
    QUALIFY gid = min(gid) OVER (PARTITION BY gnaf_pid)
),
walks AS (
    SELECT gnaf_pid, target, [gnaf_pid] AS visited FROM pointers
    UNION ALL
    SELECT walks.gnaf_pid, onward.target, list_append(visited, onward.gnaf_pid)
    FROM walks JOIN pointers AS onward ON onward.gnaf_pid = walks.target
    WHERE NOT list_contains(visited, walks.target) AND walks.target NOT IN (SELECT target FROM principals)
)
SELECT gnaf_pid,
       CASE WHEN gid IS NOT NULL THEN 'resolved' WHEN list_contains(visited, target) THEN 'cycle'
            ELSE 'broken' END AS status,
       if(gid IS NULL, NULL, target) AS principal_pid, if(gid IS NULL, NULL, len(visited))::INT AS hops, hex_pid
FROM walks LEFT JOIN principals USING (target)
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY gnaf_pid)
