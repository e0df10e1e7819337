SELECT min(calendar_date) AS first_calendar_date, max(calendar_date) AS last_calendar_date FROM dim_date
