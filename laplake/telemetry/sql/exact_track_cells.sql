-- uses: position_fixes
SELECT circuit, year, count(*) AS fix_count,
       count(DISTINCT (floor(x / 10), floor(y / 10))) AS cell_count
FROM position_fixes JOIN src_sessions USING (session_ref)
WHERE circuit IS NOT NULL
GROUP BY GROUPING SETS ((circuit, year), (circuit))
