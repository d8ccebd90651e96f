"""Whole jobs over a folder of input tables; every query function takes ``(spark, folder)``."""
