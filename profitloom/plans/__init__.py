"""Jobs over a folder of stored tables: each takes (spark, root) and returns a
lazy DataFrame; nothing runs until the caller writes or collects it."""
