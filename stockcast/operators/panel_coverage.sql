-- uses: monthly_base
-- Size of the filled panel.
SELECT count(*) AS rows, count(DISTINCT product_category_name) AS categories,
       count(DISTINCT year_month) AS months, min(year_month) AS first_month, max(year_month) AS last_month
FROM monthly_base
