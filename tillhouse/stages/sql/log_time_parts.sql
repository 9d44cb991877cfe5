SELECT msg_id, day(local_time)::INTEGER AS day_of_month, hour(local_time)::INTEGER AS hour_of_day,
       monthname(local_time) AS month_name, offset_minutes, instant AS request_time
FROM hits
