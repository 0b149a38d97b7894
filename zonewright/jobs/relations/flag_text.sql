SELECT unnest(['t', 'true', 'y', 'yes', '1']) AS word, true AS flag
UNION ALL SELECT unnest(['f', 'false', 'n', 'no', '0']), false
