-- The listed objects that are not markers, checksums, logs or temporary files.
SELECT *, string_split(object_key, '/') AS pieces
FROM lake_files
WHERE len(list_filter(pieces, lambda piece: piece[1] IN ('_', '.'))) = 0
