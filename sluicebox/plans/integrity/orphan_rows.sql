-- uses: foreign_keys
SELECT table_name, column_name, row_id, parent_id AS missing_id FROM foreign_keys WHERE NOT parent_exists
