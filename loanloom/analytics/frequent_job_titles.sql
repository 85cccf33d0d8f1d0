SELECT lower(emp_title) AS job_title, count(*) AS estimated_count
FROM csv_feed
WHERE emp_title != ''
GROUP BY job_title
QUALIFY count(*) * 200 >= sum(count(*)) OVER ()
