WITH judged AS (
    SELECT consult_id, coalesce(view_name <> '' AND question <> '', false) AS is_valid, ship_context AS facts,
           CASE WHEN NOT coalesce(is_valid AND isfinite(ship_context.current_pct) AND isfinite(ship_context.thr), false)
               THEN NULL
                WHEN ship_context.current_pct >= ship_context.thr AND ship_context.clean_count >= 3 THEN 1
                WHEN ship_context.current_pct >= ship_context.thr THEN 2
                WHEN ship_context.current_pct >= ship_context.thr / 2 THEN 3 END AS choice
    FROM consults
)
SELECT consult_id, is_valid, ['ESCALATE_DRYDOCK', 'SCHEDULE_CLEANING', 'MONITOR'][choice] AS action_type,
       CASE WHEN choice IS NOT NULL THEN facts.ship_id END AS ship_id,
       'Speed loss is ' || round(try_cast(facts.current_pct AS DECIMAL(30, 12)), 1)
           || '% against a limit of ' || facts.thr
           || ['%: cleaning no longer lasts, so evaluate a dry dock.', '%: schedule an underwater cleaning.',
               '%: keep watching the trend.'][choice] AS summary
FROM judged
