SELECT ship_id, day, foc_eq24, exp(fitted) AS reference_foc, residual
FROM clean_hull_residuals JOIN fuel_target USING (ship_id, day)
WHERE curve = 'fuel'
