-- uses: judged_versions
SELECT order_id, max(batch_id) AS last_batch_id,
    coalesce(first(core_reason ORDER BY batch_id DESC, core_reason NULLS LAST), 'CLEAN') AS verdict,
    count(*) - count(core_reason) AS clean_versions, count(core_reason) AS rejected_versions,
    clean_versions > 0 AND rejected_versions > 0 AS in_both_layers
FROM (SELECT DISTINCT * FROM judged_versions)
WHERE order_id IS NOT NULL
GROUP BY order_id
