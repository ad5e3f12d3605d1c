"""Business reports, each computed from staged sales or a mart."""
