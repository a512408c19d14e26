-- uses: monthly_base
-- Split label of each panel row by its own month.
SELECT year_month, product_category_name,
       CASE WHEN year_month <= DATE '2017-12-01' THEN 'train'
            WHEN year_month <= DATE '2018-05-01' THEN 'validation' ELSE 'backtest' END AS dataset
FROM monthly_base
