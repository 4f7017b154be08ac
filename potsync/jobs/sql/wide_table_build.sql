WITH picked AS {{labelled_readings}} SELECT * FROM {{picked_to_wide}}
