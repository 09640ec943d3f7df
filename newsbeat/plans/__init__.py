"""End-to-end jobs. Each public job takes (spark, tables) — the folder holding the feed's Parquet
tables — and returns a lazy DataFrame; `run_*` functions also write their outputs."""
