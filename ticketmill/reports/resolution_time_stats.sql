WITH times AS (
    SELECT project_code, ifnull(pname, '(none)') AS type_urgence,
           (epoch_us(resolutiondate) - epoch_us(created)) / 3.6e9 AS length
    FROM ${exported_issues}
    LEFT JOIN issue_constant ON kind = 'priority' AND issue_constant.id = priority
    WHERE resolutiondate >= created
)
SELECT project_code, type_urgence, count(*) AS issues, avg(length) AS mean_hours,
       quantile_cont(length, 0.5) AS median_hours, quantile_cont(length, 0.9) AS p90_hours
FROM times
GROUP BY ALL
