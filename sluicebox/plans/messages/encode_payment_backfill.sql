SELECT payment_id, 'cdc.public.payments' AS topic, to_json({payment_id: payment_id})::VARCHAR AS key_json,
    to_json({
        before: NULL,
        after: {
            payment_id: payment_id, order_id: order_id, payment_method: payment_method, amount: amount::VARCHAR,
            status: status, created_at: epoch_us(created_at)
        },
        source: {lsn: 0},
        op: 'r'
    })::VARCHAR AS value_json
FROM payments
