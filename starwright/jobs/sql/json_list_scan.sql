SELECT created_at AS load_ts, record_no, category_name FROM ({{stage_categories}})
