SELECT calendar_date, count(*)::BIGINT AS duplicate_count
FROM dim_date
GROUP BY calendar_date
HAVING count(*) > 1
