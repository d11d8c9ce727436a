SELECT *
FROM page_ctr
WHERE ga_id IS NOT NULL AND session_channel_1 IN ('Search', 'Direct')
    AND content_type_1 <> 'Site Navigation' AND num_pclicks > num_pv
