-- uses: evaluate_naive
-- Lowest validation MAE per category, ties to the earlier rule.
SELECT category, model, mae AS validation_mae
FROM evaluate_naive
WHERE dataset = 'validation'
QUALIFY row_number() OVER (PARTITION BY category ORDER BY mae,
        list_position(['lag_1', 'ma_2', 'wma_3', 'ma_3', 'lag_2'], model)) = 1
