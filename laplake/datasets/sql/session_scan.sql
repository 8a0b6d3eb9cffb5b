-- uses: feed_rows, ready_sessions
SELECT session_ref, feed, count(*) AS row_count, max(received_at) AS last_received
FROM feed_rows JOIN ready_sessions USING (session_ref)
GROUP BY ALL
