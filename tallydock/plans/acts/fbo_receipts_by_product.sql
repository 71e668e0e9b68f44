-- uses: load_fbo_acts
SELECT date, account, nullif(regexp_extract(vendor_code, 'wild[0-9]+'), '') AS local_vendor_code,
       sum(quantity)::BIGINT AS quantity, count(DISTINCT box_barcode) AS boxes, count(DISTINCT document) AS documents,
       count(*) FILTER (kiz != 'Нет КИЗов') AS marked_lines
FROM load_fbo_acts
GROUP BY ALL
