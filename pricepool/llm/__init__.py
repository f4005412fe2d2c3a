"""Preparation of training text at scale: quality scores, near-duplicate
detection, benchmark decontamination, repeated-passage removal, token counts,
source mixing, sharding and WARC archives, as Spark jobs."""
