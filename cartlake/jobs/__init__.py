"""Runnable jobs taking (spark, data_dir), and plain-SQL statements of them."""
