-- uses: clean_assembly_tasks
WITH RECURSIVE namings AS (
    SELECT nm_id, local_vendor_code AS code
    FROM (SELECT nm_id, local_vendor_code FROM article UNION SELECT nm_id, local_vendor_code FROM clean_assembly_tasks)
    WHERE nm_id IS NOT NULL AND local_vendor_code != ''
), reach(code, relative) AS (
    SELECT code, code FROM namings
    UNION
    SELECT reach.code, b.code FROM reach JOIN namings a ON a.code = reach.relative JOIN namings b USING (nm_id)
)
SELECT reach.code AS local_vendor_code, min(relative) AS family_code,
       count(DISTINCT relative) AS family_codes, count(DISTINCT nm_id) AS family_cards
FROM reach JOIN namings ON namings.code = reach.relative
GROUP BY reach.code
