-- uses: judged_versions
SELECT batch_id, count(*) - count(core_reason) AS silver_rows, count(core_reason) AS quarantine_rows,
    count(*) FILTER (core_reason = 'INVALID_SHOP_ID') AS invalid_shop_rows,
    count(*) FILTER (core_reason = 'LATE_ARRIVAL') AS late_rows, quarantine_rows > 0 AS alert
FROM (SELECT DISTINCT * FROM judged_versions)
GROUP BY batch_id
