"""The series job: ingest downloaded CSV text into a quality-gated Bronze table of exchange rates."""
