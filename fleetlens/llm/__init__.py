"""Operators that prepare text corpora for language-model training: scoring, de-duplication,
decontamination, mixing, sharding, extraction, formatting and token files."""
