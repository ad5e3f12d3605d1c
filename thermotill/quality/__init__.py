"""Data quality: profiling raw feeds, auditing staged data, and injecting known defects."""
