"""Sources and sinks: the JSON Lines ad dump, Parquet corpora and result folders."""
