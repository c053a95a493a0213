-- How late the new events of each delivery are.
-- uses: merged_log
SELECT
    brought_on AS delivered_on, count(*) AS new_events,
    count(*) FILTER (WHERE date < brought_on) AS late_events,
    count(*) FILTER (WHERE date < brought_on - 7) AS over_a_week_late,
    count(DISTINCT date) FILTER (WHERE date < brought_on) AS days_reopened,
    greatest(brought_on - min(date), 0)::INT AS most_days_late
FROM merged_log
WHERE brought_on IS NOT NULL
GROUP BY brought_on
