"""Spark jobs that prepare text for training language models: filtering, finding repeated
and licensed text, vector search, packing into sequences and formatting conversations."""
