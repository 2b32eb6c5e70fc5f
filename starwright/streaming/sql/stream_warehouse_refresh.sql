WITH RECURSIVE {{response_staging}}, {{stored_warehouse}}, {{replayed_loads}}
{{warehouse_run_log}}
