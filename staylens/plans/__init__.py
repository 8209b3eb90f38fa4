"""The jobs: ingestion, cleaning, gold modelling, validation, reports and profiling."""
