-- Phone texts (null as one group) held by two or more customers, with their sorted ids.
SELECT reg_mob, count(*)::BIGINT AS customers, list_sort(list(customer_id::BIGINT)) AS ids
FROM customer_details GROUP BY reg_mob HAVING count(*) >= 2
