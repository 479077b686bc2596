SELECT ship_id, day,
       CASE WHEN NOT is_hidden AND total > 0 THEN total END AS foc_eq,
       CASE WHEN hours_full_speed >= 4 THEN foc_eq / hours_full_speed * 24 END AS foc_eq24,
       CASE WHEN NOT is_hidden THEN len(list_filter(amounts, lambda amount: amount > 0))::INTEGER END AS n_fuels,
       CASE WHEN list_max(amounts) > 0
            THEN ['HSHFO', 'ULSFO', 'VLSFO', 'LSMGO', 'BIO_HSFO'][list_position(amounts, list_max(amounts))]
       END AS main_fuel
FROM fuel_amounts
