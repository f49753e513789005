SELECT * FROM typed_lines WHERE error IS NULL
