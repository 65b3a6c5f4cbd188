SELECT line_id, verdict, x, y, payload AS urls FROM csv_records WHERE origin = 'urls'
