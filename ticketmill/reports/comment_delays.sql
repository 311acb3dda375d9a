-- Each project's sorted delays, whose percentiles approx_comment_delay_percentiles estimates.
SELECT project_code,
       list_sort(list((epoch_us(written.created) - epoch_us(issues.created)) // 1000000)) AS delays
FROM issue_action written JOIN ${exported_issues} issues ON issues.id = issueid
WHERE written.created >= issues.created
GROUP BY project_code
