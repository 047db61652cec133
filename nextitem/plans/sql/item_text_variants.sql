-- item_text_variants: reference result in DuckDB over the tables registered as views.
SELECT lower(trim(itemID, ' 	
')) AS normal, count(DISTINCT itemID)::BIGINT AS variants, count(*)::BIGINT AS rows
FROM translog WHERE itemID IS NOT NULL GROUP BY 1 HAVING count(DISTINCT itemID) >= 2
