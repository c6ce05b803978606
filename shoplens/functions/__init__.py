"""Column expressions: labels from ratings and thresholds, the repeatable id
sample, the keyed split hash, the whitespace tokenizer and the term hash."""
