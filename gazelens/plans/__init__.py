"""Named jobs over a folder of topic tables, each ``(spark, tables_dir) -> DataFrame``."""
