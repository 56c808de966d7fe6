-- uses: curated_rows
SELECT * EXCLUDE (is_swapped, batch_id, batch_time) FROM curated_rows
