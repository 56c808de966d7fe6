-- uses: images
SELECT topic, msg_partition, msg_offset, e.msg_timestamp,
    CASE
        WHEN kind = 'corrupt' THEN 'CORRUPT'
        WHEN e.op IS NULL OR e.op NOT IN ('c', 'r', 'u', 'd') THEN 'BAD_OP'
        WHEN e.lsn IS NULL THEN 'NO_LSN'
        WHEN row_key IS NULL THEN 'NO_KEY'
        WHEN (TRY_CAST(TRY(decode(msg_key)) AS JSON) -> key_name)::VARCHAR IS DISTINCT FROM row_key::VARCHAR
            THEN 'KEY_MISMATCH'
        WHEN key_name IN ('order_id', 'payment_id') AND e.op <> 'd' AND created_at IS NULL THEN 'NO_EVENT_TIME'
    END AS reason,
    octet_length(msg_value) AS value_bytes
FROM envelopes e
LEFT JOIN (FROM images WHERE side = if(op = 'd', 'before', 'after')) USING (topic, msg_partition, msg_offset)
WHERE key_name IS NOT NULL AND kind <> 'tombstone' AND reason IS NOT NULL
