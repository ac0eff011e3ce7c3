"""Preparation of text corpora for language-model training: labelling, filtering,
de-duplication, tokenisation, packing and archiving, each as a Spark job."""
