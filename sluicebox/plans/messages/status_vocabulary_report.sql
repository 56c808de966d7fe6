-- uses: order_images
SELECT status, score AS status_score, count(*) AS messages, count(DISTINCT order_id) AS orders,
    CASE
        WHEN regexp_full_match(status, ' *[a-zA-Z]+ *') AND upper(trim(status)) IN ('PENDING', 'SHIPPED', 'DELIVERED')
        THEN upper(trim(status))
    END AS probable_status
FROM order_images
GROUP BY status, score
