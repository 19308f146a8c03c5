"""Structured Streaming jobs: running word counts, exactly-once landings and table upserts.

Sources are message topics (Kafka) or folders of Parquet files arriving over time; every stream is
read with an explicit schema and keeps its progress and state in a checkpoint folder, so a stopped
query resumes where it left off without counting a record twice.
"""
