WITH RECURSIVE holders AS (
    SELECT DISTINCT customer_id, customer_unique_id,
        min(customer_unique_id) OVER (PARTITION BY customer_id) AS lowest
    FROM shop_customers
    WHERE customer_unique_id IS NOT NULL
), links (customer_unique_id, other) AS (
    SELECT customer_unique_id, lowest FROM holders
    UNION
    SELECT lowest, customer_unique_id FROM holders
), reachable (customer_unique_id, origin) AS (
    SELECT customer_unique_id, min(other) AS origin
    FROM links
    GROUP BY customer_unique_id
    HAVING origin = customer_unique_id
    UNION
    SELECT other, origin FROM reachable JOIN links USING (customer_unique_id) WHERE other > origin
), members AS (
    SELECT customer_unique_id, min(origin) AS group_id FROM reachable GROUP BY ALL
), sizes AS (
    SELECT group_id, count(DISTINCT customer_unique_id) AS n_persons,
        count(DISTINCT customer_id) AS n_records
    FROM members JOIN holders USING (customer_unique_id)
    GROUP BY group_id
)
SELECT customer_unique_id, group_id, n_persons, n_records FROM members JOIN sizes USING (group_id)
