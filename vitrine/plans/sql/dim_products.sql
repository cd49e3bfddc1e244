SELECT * EXCLUDE (seq, reason) FROM {{catalogue}} WHERE reason IS NULL
