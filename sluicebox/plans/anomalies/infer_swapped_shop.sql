-- uses: shop_proposals
SELECT order_id, role, shop_id, predicted_shop_id FROM shop_proposals
