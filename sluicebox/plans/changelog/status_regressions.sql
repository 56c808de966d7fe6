-- uses: order_changes
SELECT order_id, lsn, status, score AS status_score, max(score) OVER earlier AS earlier_peak
FROM order_changes
WHERE op <> 'd'
WINDOW earlier AS (PARTITION BY order_id ORDER BY lsn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY status_score < earlier_peak
