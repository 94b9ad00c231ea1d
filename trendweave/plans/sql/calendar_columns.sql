-- Calendar fields of every ticket row: day, year, 0-based month, month bounds and ISO day text.
SELECT ticket_id, loaded_at, CAST(status_new_at AS DATE) AS day, year(status_new_at)::INT AS year,
       (month(status_new_at) - 1)::INT AS month0, CAST(date_trunc('month', status_new_at) AS DATE) AS month_start,
       last_day(status_new_at)::DATE AS month_end, strftime(status_new_at, '%Y-%m-%d') AS day_text
FROM tickets
