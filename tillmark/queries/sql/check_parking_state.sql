SELECT sales_id, is_resolved IS TRUE AND resolved_at IS NULL AS resolved_without_time,
       is_resolved IS FALSE AND resolved_at IS NOT NULL AS open_with_time,
       (resolved_at < parked_at) IS TRUE AS resolved_before_parked
FROM prior_parked_sales
WHERE resolved_without_time OR open_with_time OR resolved_before_parked
