-- uses: envelopes
-- One row per before or after image of a captured topic, with the fields of all tables decoded.
SELECT topic, msg_partition, msg_offset, msg_timestamp, op, lsn, commit_ms, side, image,
    TRY_CAST(regexp_extract(image -> key_name, '^-?\d+$') AS BIGINT) AS row_key,
    TRY_CAST(regexp_extract(image -> 'order_id', '^-?\d+$') AS BIGINT) AS order_id,
    TRY_CAST(regexp_extract(image -> 'customer_id', '^-?\d+$') AS BIGINT) AS customer_id,
    TRY_CAST(regexp_extract(image -> 'shop_id', '^-?\d+$') AS BIGINT) AS shop_id,
    TRY_CAST(regexp_extract(image -> 'product_id', '^-?\d+$') AS BIGINT) AS product_id,
    TRY_CAST(regexp_extract(image -> 'category_id', '^-?\d+$') AS BIGINT) AS category_id,
    TRY_CAST(regexp_extract(image -> 'quantity', '^-?\d+$') AS INTEGER) AS quantity,
    TRY_CAST(regexp_extract(image -> 'stock_quantity', '^-?\d+$') AS INTEGER) AS stock_quantity,
    make_timestamp(TRY_CAST(regexp_extract(image -> 'created_at', '^-?\d{1,18}$') AS BIGINT)) AS created_at,
    make_timestamp(TRY_CAST(regexp_extract(image -> 'updated_at', '^-?\d{1,18}$') AS BIGINT)) AS updated_at,
    TRY_CAST(regexp_extract(image ->> 'total_price', '^[-+.eE\d]+$') AS DECIMAL(10, 2)) AS total_price,
    TRY_CAST(regexp_extract(image ->> 'paid_amount', '^[-+.eE\d]+$') AS DECIMAL(10, 2)) AS paid_amount,
    TRY_CAST(regexp_extract(image ->> 'price', '^[-+.eE\d]+$') AS DECIMAL(10, 2)) AS price,
    TRY_CAST(regexp_extract(image ->> 'unit_price', '^[-+.eE\d]+$') AS DECIMAL(10, 2)) AS unit_price,
    TRY_CAST(regexp_extract(image ->> 'amount', '^[-+.eE\d]+$') AS DECIMAL(10, 2)) AS amount,
    image ->> 'status' AS status,
    image ->> 'payment_method' AS payment_method,
    image ->> 'name' AS name,
    image ->> 'address' AS address
FROM (
    SELECT *, unnest(['before', 'after']) AS side, unnest(json_extract(doc, ['$.before', '$.after'])) AS image
    FROM envelopes
    WHERE key_name IS NOT NULL
)
WHERE json_type(image) = 'OBJECT'
