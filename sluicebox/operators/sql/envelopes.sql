-- Every message, with its value as "doc" if that is one JSON object.
SELECT *,
    CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN doc IS NULL THEN 'corrupt' ELSE 'envelope' END AS kind,
    doc ->> 'op' AS op,
    TRY_CAST(regexp_extract(doc -> '$.source.lsn', '^-?\d+$') AS BIGINT) AS lsn,
    TRY_CAST(regexp_extract(doc -> '$.source.ts_ms', '^-?\d+$') AS BIGINT) AS commit_ms,
    CASE topic
        WHEN 'cdc.public.orders' THEN 'order_id'
        WHEN 'cdc.public.order_items' THEN 'order_item_id'
        WHEN 'cdc.public.payments' THEN 'payment_id'
        WHEN 'cdc.public.products' THEN 'product_id'
        WHEN 'cdc.public.deliveries' THEN 'delivery_id'
    END AS key_name
FROM (
    SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc
    FROM (SELECT *, TRY_CAST(TRY(decode(msg_value)) AS JSON) AS parsed FROM cdc_messages)
)
