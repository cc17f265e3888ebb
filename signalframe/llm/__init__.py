"""Preparing text corpora for language-model training, as Spark jobs.

One module per operator: ``tokens`` (token-id output), ``decontamination``,
``neighbours`` (nearest vectors), ``scoring`` (a compression-style language
model), ``quotations`` (conversations from quoted replies), ``repeats``
(removal of repeated passages), ``simhash`` (near-duplicate documents),
``mixing`` (source weights), ``pseudonyms`` (personal data) and ``quality``
(a compression classifier). Each has an operator on DataFrames and, where it
serves the stored tables, a job taking ``(spark, tables folder)``.
"""
