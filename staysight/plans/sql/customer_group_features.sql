SELECT row_id,
       concat_ws('|', coalesce(customer_type, 'nan'), coalesce(market_segment, 'nan'),
                 coalesce(distribution_channel, 'nan'), coalesce(CAST(is_repeated_guest AS VARCHAR), 'nan')) AS customer_group_key,
       adr * CASE WHEN total_stays < 1 THEN 1 ELSE total_stays END AS estimated_revenue
FROM cleaned
