-- The last value of each top-level field of every payload that is a JSON object.
SELECT seq, field.key AS field, last(field.type ORDER BY field.id) AS kind,
    last(field.value ->> '$' ORDER BY field.id) AS text
FROM (SELECT seq, if(json_valid(payload), payload, 'null') AS document FROM output_feed),
    json_each(document) AS field
WHERE json_type(document) = 'OBJECT'
GROUP BY ALL
