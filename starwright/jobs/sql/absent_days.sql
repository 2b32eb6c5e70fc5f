-- The calendar rows for those "days" that the stored calendar lacks.
SELECT date_id, day(date_id)::SMALLINT AS day, month(date_id)::SMALLINT AS month,
    year(date_id)::SMALLINT AS year, quarter(date_id)::SMALLINT AS quarter,
    isodow(date_id) > 5 AS is_weekend
FROM days ANTI JOIN dim_date USING (date_id)
