SELECT line_id, verdict, x, y, payload AS text FROM csv_records WHERE origin = 'corpus'
