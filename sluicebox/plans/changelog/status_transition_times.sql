-- uses: order_changes
WITH stays AS (
    SELECT * FROM order_changes
    WHERE op <> 'd' AND commit_ms IS NOT NULL
    WINDOW history AS (PARTITION BY order_id ORDER BY lsn)
    QUALIFY row_number() OVER history = 1 OR lag(status) OVER history IS DISTINCT FROM status
),
moves AS (
    SELECT order_id, lag(status) OVER history AS from_status, status AS to_status,
        commit_ms - lag(commit_ms) OVER history AS wait_ms
    FROM stays
    WINDOW history AS (PARTITION BY order_id ORDER BY lsn)
    QUALIFY row_number() OVER history > 1
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
    min(wait_ms) AS min_wait_ms, max(wait_ms) AS max_wait_ms, avg(wait_ms) AS mean_wait_ms
FROM moves
GROUP BY ALL
