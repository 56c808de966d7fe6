-- uses: judged_versions
SELECT coalesce(core_reason, 'CLEAN') AS core_verdict, coalesce(extended_reason, 'CLEAN') AS extended_verdict,
    count(*) AS row_count, count(DISTINCT order_id) AS orders,
    coalesce(sum(total_price), 0)::DECIMAL(18, 2) AS total_value
FROM (SELECT DISTINCT * FROM judged_versions)
GROUP BY ALL
