-- uses: supply_chain_responses
WITH entries AS (
    SELECT response_id, run_id, account, unnest(listed) AS e, generate_subscripts(listed, 1)::INT AS entry_no
    FROM (SELECT *, json_extract(if(good, body, NULL), '$.supplies[*]') AS listed FROM supply_chain_responses)
    WHERE ending != 'refused' AND (end_id IS NULL OR response_id <= end_id)
)
SELECT response_id, entry_no, run_id,
       timezone('UTC', try_cast(e ->> 'closedAt' AS TIMESTAMPTZ)) AS closed_at,
       timezone('UTC', try_cast(e ->> 'scanDt' AS TIMESTAMPTZ)) AS scan_dt,
       timezone('UTC', try_cast(e ->> 'rejectDt' AS TIMESTAMPTZ)) AS reject_dt,
       (e ->> 'destinationOfficeId')::INT AS destination_office_id,
       e ->> 'id' AS id,
       e ->> 'name' AS name,
       timezone('UTC', try_cast(e ->> 'createdAt' AS TIMESTAMPTZ)) AS created_at,
       (e ->> 'cargoType')::INT AS cargo_type,
       (e ->> 'done')::BOOLEAN AS done,
       account
FROM entries
WHERE (e ->> 'id') IS NOT NULL
