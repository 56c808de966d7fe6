-- uses: delivered_changes
SELECT topic, row_key, lsn, op, msg_partition, msg_offset, count(*) OVER (PARTITION BY topic, row_key) - 1 AS superseded
FROM delivered_changes
QUALIFY row_number() OVER (PARTITION BY topic, row_key ORDER BY lsn, msg_timestamp, msg_partition, msg_offset)
    = superseded + 1
