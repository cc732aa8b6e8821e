-- uses: latest_updates
SELECT * FROM shop_orders ANTI JOIN latest_updates USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, changed_at, n_updates) FROM latest_updates
