"""Export ingestion: map columns by name, report schema drift and quarantine invalid records."""
