-- uses: images
SELECT *, coalesce(list_position(['PENDING', 'SHIPPED', 'DELIVERED'], status), 0) AS score
FROM images
WHERE op IN ('c', 'r', 'u', 'd') AND lsn IS NOT NULL AND row_key IS NOT NULL AND side = if(op = 'd', 'before', 'after')
