-- Each task with the code of its product card.
SELECT task_id AS order_id, local_vendor_code FROM assembly_task JOIN article ON nm_id = article_id
