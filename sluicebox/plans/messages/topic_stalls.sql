SELECT topic, lag(msg_timestamp) OVER (PARTITION BY topic ORDER BY msg_timestamp) AS silent_from,
    msg_timestamp AS silent_until, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM (SELECT topic, msg_timestamp FROM cdc_messages UNION ALL SELECT '*', msg_timestamp FROM cdc_messages)
QUALIFY silent_until > silent_from + INTERVAL 1 MINUTE
