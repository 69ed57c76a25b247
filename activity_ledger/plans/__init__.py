"""End-to-end jobs: the daily merge, chains of runs, run-log replay, manifest loading."""
