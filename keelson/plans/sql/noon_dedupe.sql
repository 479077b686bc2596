SELECT ship_id, day, first(report_id ORDER BY has_predict DESC, report_id) AS report_id,
       bool_or(has_predict) AS has_predict, count(*) AS n_reports, any_value(n_versions) AS n_versions
FROM keyed_reports
JOIN (
    SELECT ship_id, day, count(*) AS n_versions
    FROM (SELECT DISTINCT * EXCLUDE (report_id, source_file, received_at) FROM keyed_reports)
    GROUP BY ship_id, day
) USING (ship_id, day)
GROUP BY ship_id, day
