-- uses: delivered_changes
SELECT topic, count(*) FILTER (nth = 1) AS changes, count(*) FILTER (nth = 2) AS redelivered_changes,
    count(*) FILTER (nth > 1) AS redeliveries, max(nth) AS most_copies, max(delay) AS longest_repeat_micros
FROM (
    SELECT topic, row_number() OVER copies AS nth,
        epoch_us(msg_timestamp) - epoch_us(first(msg_timestamp) OVER copies) AS delay
    FROM delivered_changes
    WINDOW copies AS (PARTITION BY topic, row_key, lsn ORDER BY msg_timestamp)
)
GROUP BY topic
