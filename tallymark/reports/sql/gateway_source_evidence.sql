SELECT raw.* EXCLUDE (export_date) REPLACE (ifnull(channel_label[source_channel], source_channel) AS source_channel)
FROM raw_gateway_reference_mapping raw JOIN business_labels ON true
