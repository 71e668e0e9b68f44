-- uses: order_status_periods
SELECT *, (epoch_us(valid_to) - epoch_us(valid_from)) / 1e6 AS seconds
FROM order_status_periods
WHERE next_status IS NOT NULL
