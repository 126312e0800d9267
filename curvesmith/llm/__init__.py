"""Preparing text corpora for language models: language identification, near-duplicate and
repeated-passage and common-line removal, benchmark decontamination, quality scores, filter
audits, source mixing, chat formatting, token counts, token files, nearest neighbours and hard negatives.

Every operator takes and returns DataFrames. Texts are always processed whole. Python runs
only inside Spark tasks, over Arrow batches, and intermediate tables are written below the
session's ``spark.checkpoint.dir`` so that a lost executor never loses them.
"""
