"""DataFrame -> DataFrame operators: ingest, cleaning, traffic, ranking,
reports, lateness, interception, registry, specs, features and export."""
