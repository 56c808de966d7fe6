-- uses: changes
SELECT * FROM changes WHERE topic = 'cdc.public.orders'
