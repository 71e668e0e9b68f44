-- uses: stock_sources
SELECT product_id, physical, available - total_orders AS free, fbs + total_orders AS reserve_fbs, fbo AS reserve_fbo
FROM stock_sources
