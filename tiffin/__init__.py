"""tiffin: food-delivery analytics on Apache Spark.

Landed order files, a restaurant export and a review export become bronze,
silver and gold Parquet tables, loaded in full, incrementally or as a file
stream, and queried by dashboard and data-quality reports.
"""
