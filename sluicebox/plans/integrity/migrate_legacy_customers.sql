SELECT customer_id, words[1] AS first_name, nullif(array_to_string(words[2:], ' '), '') AS last_name, email,
    CASE
        WHEN customer_id IN (SELECT customer_id FROM customers) THEN 'EXISTS'
        WHEN len(first_name) > 50 OR len(last_name) > 50 OR len(email) > 100 THEN 'TOO_LONG'
        ELSE 'INSERTED'
    END AS outcome
FROM (SELECT *, regexp_extract_all(name, '[^ ]+') AS words FROM legacy_customers)
