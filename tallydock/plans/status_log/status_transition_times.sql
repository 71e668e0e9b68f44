-- uses: status_waits
SELECT status, next_status, count(*) AS moves, count(DISTINCT order_id) AS order_count,
       sum(epoch_us(valid_to) - epoch_us(valid_from)) / 1e6 / count(*) AS mean_seconds, max(seconds) AS max_seconds
FROM status_waits
GROUP BY ALL
