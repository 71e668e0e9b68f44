-- uses: document_list_rows
SELECT run_id, account, doc_type, (place // 50)::INT AS batch_no, count(*)::INT AS document_count,
       to_json({params: list({extension: 'xlsx', serviceName: service_name} ORDER BY place)})::VARCHAR AS payload
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, account, doc_type ORDER BY response_id, entry_no) - 1 AS place
    FROM document_list_rows
    WHERE doc_type IN ('act-income', 'act-income-mp')
)
GROUP BY ALL
