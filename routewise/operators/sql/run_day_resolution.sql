SELECT e AS expected_day, phase, dow AS day_of_week, calendar_line_no FROM good_runs
