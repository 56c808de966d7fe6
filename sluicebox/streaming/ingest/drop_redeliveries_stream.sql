-- uses: changes
SELECT topic, row_key, lsn, op, make_timestamp_ms(commit_ms) AS committed_at FROM changes
