-- Each finish counted in the four hourly windows that hold it.
SELECT job_name, time_bucket(INTERVAL 15 MINUTE, logged_at) - to_minutes(back) AS window_start,
       count(*) AS finish_count, count(*) FILTER (status = 'failed') AS failed_count,
       failed_count >= 3 AND failed_count * 4 >= finish_count AS is_alarm
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ${log_events} WHERE event = 'finish')
GROUP BY job_name, window_start
