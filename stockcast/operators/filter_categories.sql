-- uses: category_stats, feature_table
-- Feature rows of categories with mean demand of at least 50 and 10 training months.
SELECT * FROM feature_table
WHERE product_category_name IN (SELECT category FROM category_stats WHERE mean_demand >= 50 AND n_months >= 10)
