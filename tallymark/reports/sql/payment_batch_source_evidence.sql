SELECT raw.* EXCLUDE (customer_name, export_date)
    REPLACE (ifnull(channel_label[channel_type], channel_type) AS channel_type)
FROM raw_payment_batches raw JOIN business_labels ON true
