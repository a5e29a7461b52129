"""The hourly job and related batch jobs: backfill, recomputation, validation, rollups and exports."""
