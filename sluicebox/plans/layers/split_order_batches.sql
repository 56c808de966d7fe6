-- uses: judged_versions
SELECT batch_id, order_id, shop_id, created_at, core_reason AS rejection_reason,
    if(core_reason IS NULL, 'silver', 'quarantine') AS layer
FROM judged_versions
