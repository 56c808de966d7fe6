-- uses: changes
SELECT topic, row_key, lsn, op, msg_timestamp, msg_partition, msg_offset,
    max(lsn) OVER (PARTITION BY topic, row_key ORDER BY msg_timestamp, msg_partition, msg_offset) AS overtaken_by_lsn
FROM changes
QUALIFY lsn < overtaken_by_lsn
