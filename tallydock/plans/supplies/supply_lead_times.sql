-- uses: load_supplies
SELECT * EXCLUDE (waits), waits[(timed + 1) // 2] AS median_seconds, waits[(9 * timed + 9) // 10] AS p90_seconds
FROM (
    SELECT destination_office_id,
           count(*) AS supplies,
           count(*) FILTER (closed_at IS NULL) AS still_open,
           count(reject_dt) AS rejected,
           count(*) FILTER (scan_dt >= closed_at) AS timed,
           list_sort(list((epoch_us(scan_dt) - epoch_us(closed_at)) // 1000000) FILTER (scan_dt >= closed_at)) AS waits
    FROM load_supplies
    GROUP BY ALL
)
