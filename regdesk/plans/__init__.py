"""The jobs. Each module holds DataFrame-level functions and, at its end,
``(spark, folder)`` entry points that read the tables from a folder."""
