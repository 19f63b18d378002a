"""Preparing text corpora for language-model training: extraction, cleaning,
deduplication, scoring and packing, each as Spark jobs over whole tables."""
