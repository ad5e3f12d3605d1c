"""The warehouse model, from raw feeds through staging to marts, and the jobs that build it."""
