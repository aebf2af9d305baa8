"""Jobs over a folder of raw inputs, one function per query: ``f(spark, folder)``."""
