SELECT topic, msg_partition, msg_offset + 1 AS first_missing, lead(msg_offset) OVER records - 1 AS last_missing,
    last_missing - msg_offset AS missing_count, msg_timestamp AS before_time,
    lead(msg_timestamp) OVER records AS after_time
FROM cdc_messages
WINDOW records AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
