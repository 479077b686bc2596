WITH sources AS (
    SELECT ship_id, day, 'daily-pct' AS source, loss_pct AS theirs FROM reported_series
    UNION ALL SELECT ship_id, day, 'derived', smooth_pct FROM derived_series
), pairs AS (
    SELECT ship_id, source, theirs, CASE WHEN theirs IS NOT NULL THEN smooth_pct END AS ours,
           CASE WHEN isfinite(threshold_pct) THEN threshold_pct ELSE 6 END AS our_limit,
           CASE WHEN isfinite(threshold_pct) THEN threshold_pct WHEN t.ship_type = 'W1' THEN 8 ELSE 7 END AS their_limit
    FROM (SELECT *, unnest(['daily-pct', 'derived']) AS source FROM display_series)
    LEFT JOIN sources USING (ship_id, day, source)
    JOIN ship_types t USING (ship_id)
    LEFT JOIN ships USING (ship_id)
)
SELECT ship_id, source, count(theirs) AS n_days, avg(ours) AS model_mean_pct, avg(theirs) AS source_mean_pct,
       avg(abs(ours - theirs)) AS mean_abs_diff_pct,
       CASE WHEN max(ours) - min(ours) >= 1e-9 AND max(theirs) - min(theirs) >= 1e-9 THEN corr(ours, theirs) END
           AS correlation,
       avg(((ours >= our_limit) = (theirs >= their_limit)
            AND (ours >= our_limit OR (ours >= our_limit / 2) = (theirs >= their_limit / 2)))::INTEGER)
           AS same_status_rate
FROM pairs
GROUP BY ship_id, source
