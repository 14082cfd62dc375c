"""Where data comes from and goes to: landed tables, landing-zone files, raw source
lines, and the warehouse folder of Parquet tables."""
