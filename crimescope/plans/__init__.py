"""Plans: composed jobs (ingest, exports, refresh, incremental upkeep) and
helpers that shape physical plans (size-checked broadcasts, work folders)."""
