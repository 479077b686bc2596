SELECT ship_id, day, max(residual) FILTER (curve = 'hull') AS hull_resid,
       max(residual) FILTER (curve = 'propeller') AS prop_resid, bool_or(has_fit AND curve = 'hull') AS has_thrust_model
FROM clean_hull_residuals
GROUP BY ship_id, day
