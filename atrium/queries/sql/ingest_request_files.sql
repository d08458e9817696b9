SELECT * FROM parsed_request_lines
