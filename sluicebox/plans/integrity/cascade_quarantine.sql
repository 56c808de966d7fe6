-- uses: foreign_keys
WITH RECURSIVE spreads (from_table, from_id, to_table, to_id) AS (
    SELECT parent_table, parent_id, table_name, row_id FROM foreign_keys WHERE parent_exists
    UNION ALL
    SELECT table_name, row_id, parent_table, parent_id FROM foreign_keys
    WHERE parent_exists AND table_name = 'order_items' AND parent_table = 'shop_orders'
),
withheld (table_name, row_id, round_no) USING KEY (table_name, row_id) AS (
    SELECT DISTINCT table_name, row_id, 0 FROM foreign_keys WHERE NOT parent_exists
    UNION ALL
    SELECT DISTINCT to_table, to_id, latest.round_no + 1
    FROM withheld latest
    JOIN spreads ON latest.table_name = from_table AND latest.row_id = from_id
    ANTI JOIN recurring.withheld known ON known.table_name = to_table AND known.row_id = to_id
)
FROM withheld
