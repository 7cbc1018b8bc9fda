-- The well-formed lines of the latest snapshots, with every key in lower case.
SELECT
  feed,
  array_to_string(
    list_transform(
      regexp_extract_all(line_text, '"(?:[^"\\]|\\.)*"(?:\s*:)?|[^"]+'),
      lambda token: if(token[1] = '"' AND token[-1] = ':', lower(token), token)
    ),
    ''
  ) AS folded
FROM landed_snapshot_lines
WHERE if(json_valid(line_text), json_type(line_text) = 'OBJECT', false)
