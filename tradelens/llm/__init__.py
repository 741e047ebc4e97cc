"""Preparing text corpora for language-model training: de-duplication, quality
and licence labels, page extraction, archives, mixing, packing and nearest
neighbours, each as a Spark job over whole tables."""
