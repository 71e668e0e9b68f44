-- uses: stock_sources
SELECT product_id, physical, available - new_count AS free, fbs + new_count AS reserve_fbs, fbo AS reserve_fbo
FROM stock_sources
