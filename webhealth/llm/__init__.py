"""Preparing a text corpus for language-model training.

One module per step: toxicity scoring, sequence packing, line cleaning,
importance resampling, benchmark decontamination, near-duplicate and
repeated-passage detection, chat rendering, pseudonyms for personal data and
web-archive round trips.  Every module has a general operator that works on
DataFrames, and a job that takes ``(spark, data_dir)`` and applies it to one
of the tables of a corpus folder.
"""
