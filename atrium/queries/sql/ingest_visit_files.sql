SELECT * FROM parsed_visit_lines
