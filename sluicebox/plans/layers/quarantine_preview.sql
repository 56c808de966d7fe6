-- uses: judged_versions
SELECT batch_id, (row_number() OVER recent)::INTEGER AS row_no, order_id, shop_id, rejection_reason, created_at
FROM (SELECT DISTINCT batch_id, order_id, shop_id, core_reason AS rejection_reason, created_at FROM judged_versions)
WHERE rejection_reason IS NOT NULL
WINDOW recent AS (
    PARTITION BY batch_id ORDER BY created_at DESC NULLS LAST, order_id NULLS LAST, shop_id NULLS LAST, rejection_reason
)
QUALIFY row_no <= 20
