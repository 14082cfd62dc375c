"""The jobs: bronze, silver and gold layers, load pipelines, reports, profiles,
raw-source preparation, exports and models."""
