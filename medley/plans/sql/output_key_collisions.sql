SELECT store_key, product, item_id, claims, wins FROM key_claims WHERE claims > 1
