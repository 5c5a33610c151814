"""Operators that prepare text corpora for language-model training: document
fingerprints, quality and toxicity models, repeated-text removal, sharding,
source mixing, chat formatting and subword encoding."""
