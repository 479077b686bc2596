SELECT ship_id,
       CASE WHEN current_pct >= threshold_pct THEN 'crit' WHEN current_pct >= threshold_pct / 2 THEN 'watch'
           ELSE 'good' END
           AS status,
       CASE WHEN status = 'crit' THEN 0
            ELSE least(365, round((threshold_pct - current_pct)
                                  / greatest(0.008, (trend_pct[24] - trend_pct[18]) / 180)))
       END::INTEGER AS buffer_days,
       CASE WHEN source = 'iso' THEN recommend_drydock ELSE clean_count >= 3 END AS needs_drydock,
       CASE WHEN status = 'good' THEN 'none' WHEN status = 'watch' THEN 'watch'
            WHEN needs_drydock THEN 'evaluate_drydock' ELSE 'schedule_cleaning' END AS advice,
       greatest(2, 7 - 1.5 * clean_count)::DOUBLE AS cleaning_life_months
FROM ship_cards LEFT JOIN drydock_recommendation USING (ship_id)
