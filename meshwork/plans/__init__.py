"""Runnable jobs taking ``(spark, tables_dir)``, file-to-file and resumable jobs, and the SQL
that states what each exact job returns."""
