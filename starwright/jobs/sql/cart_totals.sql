WITH {{snapshot_staging}}
FROM totals
