-- uses: delivered_changes
-- The first delivery of each change. The one that "decides" has the greatest lsn of its key.
SELECT *, lsn = max(lsn) OVER (PARTITION BY topic, row_key) AS decides
FROM delivered_changes
QUALIFY row_number() OVER (PARTITION BY topic, row_key, lsn ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
