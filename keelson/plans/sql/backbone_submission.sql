SELECT ship_id, day, predict_fuel AS fuel_type, hours_full_speed,
       exp(intercept + slope * coalesce(log_v3d23, anchor_median)) AS predicted_foc_eq24,
       round(predicted_foc_eq24 * 40.2
             / CASE replace(predict_fuel, 'ME_FULLSPEED_CONSUMP_', '')
                   WHEN 'ULSFO' THEN 41.2 WHEN 'LSMGO' THEN 42.7 WHEN 'BIO_HSFO' THEN 39.4 ELSE 40.2 END
             * hours_full_speed / 24, 2) AS predicted_value
FROM clean_daily_job JOIN backbone_fit ON predict_fuel IS NOT NULL
