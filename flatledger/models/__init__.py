"""Statistical models. Spark aggregates the stored sales, leaving only small systems to solve."""
