SELECT reg_id, reg_name FROM forecast_regions WHERE horizon = 'medium'
