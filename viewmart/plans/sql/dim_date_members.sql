SELECT year, month, day, hour, is_new FROM date_slots
