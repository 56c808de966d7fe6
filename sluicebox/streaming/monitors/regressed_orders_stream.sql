-- uses: order_changes
SELECT order_id, lsn, status, max(score) OVER (PARTITION BY order_id) AS peak_score
FROM order_changes
WHERE op <> 'd'
QUALIFY decides AND score >= 1 AND score < peak_score
