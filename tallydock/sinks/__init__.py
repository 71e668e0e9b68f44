"""Output sinks: declared Parquet tables, reports and the seller's database."""
