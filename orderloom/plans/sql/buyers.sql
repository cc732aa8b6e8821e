-- uses: sales
WITH moments AS (SELECT max(sold_at) AS moment FROM sales)
SELECT * FROM (${buyers_at_moments})
