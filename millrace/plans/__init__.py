"""Named jobs over the plant's tables. Each takes ``(spark, base)``, ``base`` being the folder of the tables."""
