"""Engagement analytics for a video-streaming service, on Apache Spark.

Raw account, catalogue, viewing, review, search and recommendation tables
are profiled, refined through bronze, silver and gold Parquet layers, and
turned into engagement, content, recommendation and retention KPIs,
dashboard datasets and model-ready features.
"""
