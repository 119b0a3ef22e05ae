${stg_call_logs} UNION ALL ${stg_webforms} UNION ALL ${stg_social_media}
