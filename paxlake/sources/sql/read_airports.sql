SELECT * EXCLUDE (line_number) FROM airport_file
