-- uses: current_results
WITH RECURSIVE links AS (
    SELECT DISTINCT a.driver_id, b.driver_id AS mate
    FROM current_results a JOIN current_results b USING (session_ref, team_name)
    WHERE a.driver_id <> b.driver_id
), paths(root, driver_id, hops) USING KEY (root, driver_id) AS (
    SELECT DISTINCT driver_id, driver_id, 0 FROM current_results WHERE driver_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT p.root, l.mate, p.hops + 1
    FROM paths p JOIN links l ON l.driver_id = p.driver_id
    WHERE NOT EXISTS (FROM recurring.paths seen
                      WHERE seen.root = p.root AND seen.driver_id = l.mate)
)
SELECT driver_id, min(root) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.driver_id = p.driver_id) AS teammate_count,
       arg_min(hops, root) AS hops
FROM paths p
GROUP BY driver_id
