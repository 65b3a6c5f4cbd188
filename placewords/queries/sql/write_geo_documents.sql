SELECT x, y, one_line AS text
FROM (SELECT *, left(regexp_replace(text, '[\r\n]', '', 'g'), 131072) one_line FROM geo_documents)
WHERE isfinite(x) AND isfinite(y) AND one_line <> ''
