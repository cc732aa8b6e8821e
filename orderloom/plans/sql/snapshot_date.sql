-- uses: sales
SELECT max(sold_at) AS snapshot FROM sales
